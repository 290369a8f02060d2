"""Text quality by compression.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.  A text that
compresses better with the first resembles the good ones.  The difference of the two compressed sizes, per byte of text,
is turned into a probability by logistic regression on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

#: Labelled texts of each class that a model is fitted on; half for the dictionaries, half for the calibration.
ROWS_PER_CLASS = 4000
#: Pieces of text that a dictionary is built from.
PIECES_PER_CLASS = 8000
#: Texts are compressed in pieces of so many bytes, so that a long text is not its own dictionary.
PIECE = 512
DICTIONARY_BYTES = 110_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text: 1, size difference per byte, difference per compressed byte, compressed share."""
        if not self.good or not self.bad:
            return np.tile([1.0, 0.0, 0.0, 0.0], (len(texts), 1))
        compress = [
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False).compress
            for d in (self.good, self.bad)
        ]
        header = len(compress[0](b""))
        rows = []
        for text in texts:
            raw = (text or "").encode()
            pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
            good, bad = (sum(len(c(p)) - header + 1 for p in pieces) for c in compress)
            rows.append((1, 10 * (bad - good) / max(1, len(raw)), 10 * (bad - good) / max(1, bad + good), (bad + good) / 2 / max(1, len(raw))))
        return np.array(rows, dtype=float).reshape(-1, 4)

    def scorer(self):
        """A pandas UDF from text to the probability that it is good."""
        model = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(1 / (1 + np.exp(-np.clip(model.features(texts) @ np.array(model.weights), -30, 30))))

        return score


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary; from few texts their joined content."""
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 4)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return tuple(map(float, w))


def fit_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """A model from at most :data:`ROWS_PER_CLASS` labelled texts of each class, those with the smallest id hashes.

    ``labels`` has ``id_col`` and 1 for good, 0 for bad; other labels and null ids are left out.  If a class has no
    text, every text gets the same score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.withColumn("place", F.xxhash64("id"))
    picked = [known.filter(F.col("label") == c).orderBy("place", "id").limit(ROWS_PER_CLASS) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).filter("body <> ''")
    # at most twice ROWS_PER_CLASS short rows
    sample = materialize(spark, texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id"), "quality")

    pieces = F.explode(F.sequence(F.lit(1), F.length("body"), F.lit(PIECE)))
    cut = sample.filter("place % 2 = 0").select("label", "id", "body", pieces.alias("at"))
    cut = cut.select("label", F.xxhash64("id", "at").alias("place"), F.expr(f"substring(body, at, {PIECE})").alias("piece"))
    parts = [
        [r["piece"].encode() for r in cut.filter(F.col("label") == c).orderBy("place").limit(PIECES_PER_CLASS).collect()]
        for c in (0, 1)
    ]
    if not all(parts):
        return QualityModel(b"", b"", (0.0,) * 4)
    unfitted = QualityModel(_dictionary(parts[1]), _dictionary(parts[0]), ())

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series(list(unfitted.features(text)))

    seen = sample.filter("place % 2 <> 0").select("label", features("body").alias("x")).collect()
    if len({r["label"] for r in seen}) < 2:
        return QualityModel(b"", b"", (0.0,) * 4)
    weights = _calibrated(np.array([r["x"] for r in seen]), np.array([r["label"] for r in seen], dtype=float))
    return QualityModel(unfitted.good, unfitted.bad, weights)


def held_out(id_: Column) -> Column:
    """Whether a row is kept for testing: a fifth of all ids, by the CRC of their text."""
    return F.coalesce(F.crc32(id_.cast("string")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text", cutoff: float = 0.3
) -> DataFrame:
    """Id, ``held_out``, ``score`` (0 to 1, higher for good) and ``predicted`` (1 from ``cutoff``), one row per input row.

    Null and empty texts get the score of a text without evidence; other columns are ignored.
    """
    scored = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), model.scorer()(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
