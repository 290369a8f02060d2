"""Page addresses judged by rules and, beyond them, by the reputation of their host.

A host's share of bad pages is shrunk towards that of its registered domain, the domain's towards its suffix and the
suffix's towards the whole, each with a beta prior whose weight the data decide.  A host is blocked only where even
the low end of its posterior is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

#: Suffixes of two labels under which names are registered; all others are the last label.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.za", "co.in", "com.mx")
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Host of an address with ``://``, its ASCII letters in lower case; empty for all others."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_LOWER)


def url_path(url: Column) -> Column:
    """Path of an address with ``://``, from the slash after the host; empty for all others."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The name registered under a suffix: ``example.com`` of ``www.example.com``."""
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*DOUBLE_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last_two)


def _suffix(domain: Column) -> Column:
    last_two = F.substring_index(domain, ".", -2)
    return F.when(last_two.isin(*DOUBLE_SUFFIXES), last_two).otherwise(F.substring_index(domain, ".", -1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits: its host or a subdomain, and a path that starts with its path."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _prior_weight(children: DataFrame) -> tuple[float, float]:
    """Pooled bad share of a level and the weight of its beta prior, by the method of moments."""
    s = children.filter("pages > 0").agg(
        F.count("*").alias("groups"),
        F.sum("pages").alias("n"),
        F.sum("bad").alias("k"),
        F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("kk"),
        F.sum(F.col("pages") * F.col("pages")).alias("nn"),
    ).first()
    if not s["n"]:
        return 0.5, 2.0
    share = (s["k"] + 0.5) / (s["n"] + 1)
    between = s["kk"] - 2 * share * s["k"] + share * share * s["n"]
    free = s["groups"] - 1
    room = s["n"] - s["nn"] / s["n"] - free
    alike = (between / (share * (1 - share)) - free) / room if room > 0 else 0.5
    return share, 1 / min(0.9, max(0.002, alike)) - 1


def host_reputation(pages: DataFrame, *, z: float = 1.64) -> DataFrame:
    """Posterior share of bad pages for each host of ``pages`` (host, bad: 1, 0 or null where not labelled).

    Returns host, labelled pages, ``bad_share`` and ``bad_at_least``, the posterior's low end ``z`` deviations down.
    """
    labelled = F.col("bad").isNotNull().cast("bigint")
    counted = lambda df, *keys: df.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    hosts = counted(
        pages.select("host", labelled.alias("pages"), F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad")), "host"
    )
    # every level is summed up from these counts, so the pages are read once
    hosts = materialize(pages.sparkSession, hosts.withColumn("domain", registered_domain(F.col("host"))), "hosts")
    domains = counted(hosts, "domain").withColumn("suffix", _suffix(F.col("domain")))
    suffixes = counted(domains, "suffix")

    def shrunk(level: DataFrame, towards: Column, weight: float) -> DataFrame:
        a = towards * weight + F.col("bad")
        return level.withColumn("bad_share", a / (F.col("pages") + weight)).withColumn("held", F.col("pages") + weight)

    overall, weight = _prior_weight(suffixes)
    above = shrunk(suffixes, F.lit(overall), weight).select("suffix", F.col("bad_share").alias("above"))
    _, weight = _prior_weight(domains)
    above = shrunk(domains.join(above, "suffix"), F.col("above"), weight).select("domain", F.col("bad_share").alias("above"))
    _, weight = _prior_weight(hosts)
    out = shrunk(hosts.join(above, "domain"), F.col("above"), weight)
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("held") + 1))
    return out.select("host", "pages", "bad_share", F.greatest(F.lit(0.0), F.col("bad_share") - z * spread).alias("bad_at_least"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    limit: float = 0.5,
) -> DataFrame:
    """Allow or block each page by its address, one row per input row.

    ``outcomes`` (url, bad 0 or 1) are judged pages; ``rules`` map ``host/path`` to ``allow`` or ``block`` and are a
    short, stated list.  A page that no rule fits is blocked where its host's ``bad_at_least`` exceeds ``limit``.
    Returns id, host, path, rule, verdict, bad_share and bad_at_least.

    Null addresses and those without ``://`` have an empty host and path and are judged as one host; without
    outcomes every such page is allowed; repeated rows are each reported; other columns are ignored.
    """
    url = F.col("address")
    parsed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("address")).select(
        "id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    judged = outcomes.select(url_host(F.col("url")).alias("host"), F.col("bad").cast("int").alias("bad"))
    hosts = host_reputation(parsed.select("host", F.lit(None).cast("int").alias("bad")).unionByName(judged))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("bad_at_least") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return (
        parsed.withColumn("rule", rule)
        .join(hosts, "host", "left")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce(by_rule, by_host).alias("verdict"),
            "bad_share",
            "bad_at_least",
        )
    )
