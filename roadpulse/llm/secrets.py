"""Credentials in texts, judged by how widely each value is owned across the corpus.

A value that many owners carry, or that one owner carries through many repositories, is a copied example; one that
stands in few places looks live.  The corpus-wide counts separate the two, and also tell which opaque tokens without a
telling name deserve a finding.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.expressions import computed_once, matches
from roadpulse.workspace import materialize

#: kind: (pattern, group holding the value, shortest value).
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
}
#: Long unbroken tokens without a telling name; they count only when digits, upper and lower case mix.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    spark: SparkSession,
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner: Column | None = None,
    repository: Column | None = None,
    widely_owned: int = 3,
    widely_copied: int = 4,
) -> DataFrame:
    """Secrets of each document, one row per input row.

    ``owner`` and ``repository`` say whose a document is (by default its ``source``, and its source and language).
    Values held by ``widely_owned`` or more owners, or found in ``widely_copied`` or more repositories, are examples.  Returns the id, ``n_<kind>`` for each of
    :data:`KINDS`, ``base_sha256`` (digest of their spans), ``spans`` (these and the opaque tokens that look live,
    as ``live:start:end``), ``n_owned`` (values that look live) and ``n_copied`` (widely copied ones).

    Null and empty texts give no spans; a null owner counts as one owner; repeated rows are each reported; other
    columns are ignored.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.struct("source", "lang") if repository is None else repository
    read = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(owner, repository).alias("repository"),
    )

    def located(pattern: str, group: int, kind: str, rank: int, wanted: Callable[[Column], Column]) -> Column:
        fields = lambda m: (m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"))
        return F.transform(
            F.filter(matches(F.col("body"), pattern, group), lambda m: wanted(m["value"])),
            lambda m: F.struct(*fields(m), F.lit(kind).alias("kind"), F.xxhash64(m["value"]).alias("value")),
        )

    def long_enough(least: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= least

    named = [located(p, group, kind, i, long_enough(n)) for i, (kind, (p, group, n)) in enumerate(KINDS.items())]
    opaque = located(OPAQUE, 0, "live", len(KINDS), _mixed)
    scanned = computed_once(read, base=F.array_sort(F.concat(*named)), opaque=opaque)
    unnamed = F.filter(
        "opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))
    )
    found = materialize(
        spark,
        scanned.select("id", "owner", "repository", "base", unnamed.alias("opaque")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "secrets",
    )

    candidates = found.filter((F.size("base") > 0) | (F.size("opaque") > 0)).select(
        "row", "owner", "repository", F.inline(F.concat("base", "opaque"))
    )
    owners = (
        candidates.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    own = (F.col("owners") < widely_owned) & (F.col("repositories") < widely_copied)
    judged = (
        candidates.join(owners, "value")
        .groupBy("row")
        .agg(
            F.count_if(own).alias("n_owned"),
            F.count_if(~own).alias("n_copied"),
            F.collect_list(F.when(own & (F.col("kind") == "live"), F.struct("start", "rank", "end", "kind"))).alias("live"),
        )
    )
    base = F.transform("base", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind")]))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(base, F.coalesce("live", none)))).alias("spans"),
        F.coalesce("n_owned", F.lit(0)).alias("n_owned"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
