"""From raw documents to a training mix.

Low-quality documents go first, then boilerplate lines, near copies and documents that hold benchmark items; the rest is
repeated towards the mix's source shares and shuffled.  Every stage takes ``(spark, docs, data_dir)``, with ``docs`` what
the stage before it kept, and returns a DataFrame; between stages the documents are written out.

Stages keep rows whose text is null or empty unless their docstring says otherwise, treat rows that repeat an id alike,
and pass on further columns as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.contamination import find_items
from roadpulse.llm.jobs import SOURCE_WEIGHTS
from roadpulse.llm.lines import drop_spread_lines
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import group_near_duplicates
from roadpulse.llm.quality import fit_quality, held_out
from roadpulse.sources.tables import load_table
from roadpulse.workspace import materialize

#: Least probability of good text that a document needs to stay.
QUALITY_CUTOFF = 0.3


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have yet."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; empty ones hold no evidence against them and stay."""
    labels = load_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = fit_quality(spark, docs, labels)
    text = F.coalesce("text", F.lit(""))
    return docs.filter((text == "") | (model.scorer()(text) >= QUALITY_CUTOFF))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many sources carry; ``n_chars`` follows the text."""
    aside = {c: _unused(docs, c) for c in docs.columns if c.lower() == "lines_removed"}
    cleaned = drop_spread_lines(spark, docs.withColumnsRenamed(aside))
    changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    cleaned = cleaned.withColumn("n_chars", changed.cast("bigint")).drop("lines_removed")
    return cleaned.withColumnsRenamed({new: old for old, new in aside.items()}).select(_columns(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that repeat both id and text one stays; rows without an id or a text all stay.
    """
    copies = group_near_duplicates(spark, docs).filter("not kept").select("doc_id")
    apart = F.when(F.col("doc_id").isNull() | (F.coalesce("text", F.lit("")) == ""), F.monotonically_increasing_id())
    mark = _unused(docs, "apart")
    once = docs.withColumn(mark, apart).dropDuplicates(["doc_id", "text", mark])
    return once.join(copies, "doc_id", "left_anti").select(_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_items(docs, load_table(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(_columns(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated towards the mix's source shares, in random order."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
