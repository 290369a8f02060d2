"""Bottleneck episodes.

A segment-day's slow minutes, sorted with repeats kept, are scanned from the
left: where the element four places ahead is exactly four minutes later (five
slow minutes in a row), an episode opens; it takes in each next slow minute at
most ``max_gap`` (10) minutes after the one before, and ends at the last one
taken.  The scan then resumes after it.  Minutes before an onset never belong
to an episode.

The same rule on rows, with no Python and no per-key list:

1. Collapse slow readings to per-minute counts ``n`` (``slow_minute_counts``),
   so every segment-day has at most 1,440 rows however hot it is.
2. Sessions: a new session starts where the step from the previous slow
   minute exceeds ``max_gap``.  An open episode always runs to the end of its
   session, and the onset of the next one can only lie in a later session.
3. Onset at minute ``v`` (for ``min_run`` k): positions of ``v``'s copies, plus
   k - 1, must meet the positions of the copies of ``v + k - 1``.  With
   ``S`` = slow readings in minutes ``v+1 .. v+k-2`` and ``d`` those at
   ``v+k-1``: ``d > 0``, ``S <= k - 2`` and ``n + S + d >= k``.  Range frames
   over the minute give ``S`` and ``d``.
4. Per session, the episode starts at its earliest onset and ends at its last
   minute; a session without an onset is no episode, but its segment-day still
   reports a count of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.slow import slow_minute_counts
from roadpulse.schema import EPISODE_COLUMNS, KEY

MIN_RUN = 5
MAX_GAP = 10


def episode_sessions(
    counts: DataFrame, min_run: int = MIN_RUN, max_gap: int = MAX_GAP, distinct_minutes: bool = False
) -> DataFrame:
    """Sessions of slow minutes with their episode, from per-minute counts.

    Returns ``(segment_id, date, session, start_minute, end_minute,
    first_minute, episode_no)``; ``start_minute`` and ``episode_no`` are NULL
    for a session without an onset, ``first_minute`` is its first slow minute.
    ``distinct_minutes`` counts each slow minute once, so repeated readings
    can neither hide nor fake a run.
    """
    if min_run < 2 or max_gap < 1:
        raise ValueError("episodes need min_run >= 2 and max_gap >= 1")
    if max_gap < min_run - 1 and not distinct_minutes:
        raise ValueError("with repeated minutes, an onset of min_run readings may only span minutes within max_gap")
    n = F.lit(1).cast("long") if distinct_minutes else F.col("n")
    by_minute = Window.partitionBy(*KEY).orderBy("minute")
    if min_run > 2:
        between = F.coalesce(F.sum(n).over(by_minute.rangeBetween(1, min_run - 2)), F.lit(0))
    else:
        between = F.lit(0)
    at_end = F.sum(n).over(by_minute.rangeBetween(min_run - 1, min_run - 1))
    onset = at_end.isNotNull() & (between <= min_run - 2) & (n + between + at_end >= min_run)
    opens = F.coalesce(F.col("minute") - F.lag("minute").over(by_minute) > max_gap, F.lit(True))
    flagged = counts.select(*KEY, "minute", onset.alias("onset"), opens.cast("int").alias("opens"))
    running = by_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = (
        flagged.withColumn("session", F.sum("opens").over(running))
        .groupBy(*KEY, "session")
        .agg(
            F.min(F.when(F.col("onset"), F.col("minute"))).alias("start_minute"),
            F.max("minute").alias("end_minute"),
            F.min("minute").alias("first_minute"),
        )
    )
    by_session = Window.partitionBy(*KEY).orderBy("session").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_episode = F.col("start_minute").isNotNull()
    number = F.sum(is_episode.cast("int")).over(by_session)
    return sessions.withColumn("episode_no", F.when(is_episode, number).cast("int"))


def sessions_from_slow(
    slow: DataFrame, min_run: int = MIN_RUN, max_gap: int = MAX_GAP, distinct_minutes: bool = False
) -> DataFrame:
    return episode_sessions(slow_minute_counts(slow), min_run, max_gap, distinct_minutes)


def _duration() -> Column:
    return F.col("end_minute") - F.col("start_minute") + 1


def episodes_from_sessions(sessions: DataFrame) -> DataFrame:
    """One row per episode: number, start, inclusive end and duration in minutes."""
    return sessions.filter(F.col("start_minute").isNotNull()).select(
        *KEY,
        "episode_no",
        "start_minute",
        "end_minute",
        _duration().cast("int").alias("duration_minutes"),
    )


def detect_episodes(
    slow: DataFrame, min_run: int = MIN_RUN, max_gap: int = MAX_GAP, distinct_minutes: bool = False
) -> DataFrame:
    """Every bottleneck episode of the slow readings ``slow``; see the module rule."""
    return episodes_from_sessions(sessions_from_slow(slow, min_run, max_gap, distinct_minutes)).select(
        *EPISODE_COLUMNS
    )


def summary_from_sessions(sessions: DataFrame, first: int = 0, ends: bool = False) -> DataFrame:
    """Per segment-day with slow readings: episode count and mean duration.

    ``episode_count`` is 0 and ``mean_duration`` NULL when the day has slow
    readings but no episode.  With ``first`` = n, also the start minutes (and
    with ``ends`` the end minutes) of episodes 1..n, 0 when missing.  The
    sessions are already partitioned by segment-day, so this adds no shuffle.
    """
    is_episode = F.col("start_minute").isNotNull()
    aggs = [
        F.count("start_minute").cast("int").alias("episode_count"),
        F.avg(F.when(is_episode, _duration())).cast("double").alias("mean_duration"),
    ]
    for i in range(1, first + 1):
        nth = F.col("episode_no") == i
        aggs.append(F.coalesce(F.max(F.when(nth, F.col("start_minute"))), F.lit(0)).alias(f"episode_{i}_start"))
        if ends:
            aggs.append(F.coalesce(F.max(F.when(nth, F.col("end_minute"))), F.lit(0)).alias(f"episode_{i}_end"))
    return sessions.groupBy(*KEY).agg(*aggs)


def episode_summary(slow: DataFrame, min_run: int = MIN_RUN, max_gap: int = MAX_GAP) -> DataFrame:
    """Episode count and mean duration per segment-day with slow readings."""
    return summary_from_sessions(sessions_from_slow(slow, min_run, max_gap))


def first_episodes(
    slow: DataFrame, n: int = 2, ends: bool = False, min_run: int = MIN_RUN, max_gap: int = MAX_GAP
) -> DataFrame:
    """Episode count, mean duration and the starts (and ends) of the first ``n`` episodes."""
    summary = summary_from_sessions(sessions_from_slow(slow, min_run, max_gap), first=n, ends=ends)
    cols = ["segment_id", "date", "episode_count", "mean_duration"]
    for i in range(1, n + 1):
        cols.append(f"episode_{i}_start")
        if ends:
            cols.append(f"episode_{i}_end")
    return summary.select(*cols)


# Reference SQL (DuckDB dialect) of the episode rule in its positional form --
# an onset where the reading four places ahead is four minutes later -- over
# a ``readings`` CTE of canonical readings.  It walks the expanded rows rather
# than per-minute counts, so it checks the count-based windows above.
EPISODE_CTES_SQL = """slow AS (
  SELECT segment_id, date, minute FROM readings
  WHERE observed_at IS NOT NULL AND speed < 0.6 * reference_speed
), slow_ordered AS (
  SELECT segment_id, date, minute,
         lead(minute, 4) OVER (PARTITION BY segment_id, date ORDER BY minute) AS ahead,
         minute - lag(minute) OVER (PARTITION BY segment_id, date ORDER BY minute) AS step
  FROM slow
), slow_flagged AS (
  SELECT *, sum(CASE WHEN step IS NULL OR step > 10 THEN 1 ELSE 0 END) OVER (
           PARTITION BY segment_id, date ORDER BY minute
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM slow_ordered
), sessions AS (
  SELECT segment_id, date, session,
         min(CASE WHEN ahead = minute + 4 THEN minute END) AS start_minute,
         max(minute) AS end_minute, min(minute) AS first_minute
  FROM slow_flagged GROUP BY segment_id, date, session
), episodes AS (
  SELECT segment_id, date,
         CAST(row_number() OVER (PARTITION BY segment_id, date ORDER BY start_minute) AS INTEGER) AS episode_no,
         start_minute, end_minute, CAST(end_minute - start_minute + 1 AS INTEGER) AS duration_minutes
  FROM sessions WHERE start_minute IS NOT NULL
), episode_summary AS (
  SELECT s.segment_id, s.date, CAST(count(e.episode_no) AS INTEGER) AS episode_count,
         avg(e.duration_minutes)::DOUBLE AS mean_duration,
         coalesce(max(CASE WHEN e.episode_no = 1 THEN e.start_minute END), 0) AS episode_1_start,
         coalesce(max(CASE WHEN e.episode_no = 1 THEN e.end_minute END), 0) AS episode_1_end,
         coalesce(max(CASE WHEN e.episode_no = 2 THEN e.start_minute END), 0) AS episode_2_start,
         coalesce(max(CASE WHEN e.episode_no = 2 THEN e.end_minute END), 0) AS episode_2_end
  FROM (SELECT DISTINCT segment_id, date FROM slow) s
  LEFT JOIN episodes e ON e.segment_id = s.segment_id AND e.date = s.date
  GROUP BY s.segment_id, s.date
)"""


# The same with each slow minute of a segment-day counted once.
DISTINCT_EPISODE_CTES_SQL = EPISODE_CTES_SQL.replace(
    "SELECT segment_id, date, minute FROM readings", "SELECT DISTINCT segment_id, date, minute FROM readings", 1
)


def overnight_episodes(sessions: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Bottlenecks that run through one or more midnights, each as one event.

    Episodes stop at midnight.  When a day's first slow minute follows the last one of the day before by at most ``max_gap``
    minutes, the rule would have kept an open episode going.  Sessions are therefore numbered in minutes since a fixed day
    and chained over any number of days; an event runs from the first onset of its chain to the chain's last slow minute.
    """
    clock = lambda minute: F.datediff("date", F.lit("1970-01-01").cast("date")).cast("bigint") * 1440 + F.col(minute)
    timed = sessions.select(
        "segment_id", clock("first_minute").alias("first"), clock("start_minute").alias("onset"), clock("end_minute").alias("last")
    )
    in_order = Window.partitionBy("segment_id").orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > max_gap, F.lit(True))
    chains = timed.withColumn("apart", apart.cast("int")).withColumn("chain", F.sum("apart").over(in_order))
    events = chains.groupBy("segment_id", "chain").agg(F.min("onset").alias("onset"), F.max("last").alias("last"))
    day = lambda minutes: F.date_from_unix_date(F.floor(F.col(minutes) / 1440).cast("int"))
    minute = lambda minutes: F.pmod(F.col(minutes), F.lit(1440)).cast("int")
    return events.select(
        "segment_id",
        day("onset").alias("start_date"),
        minute("onset").alias("start_minute"),
        day("last").alias("end_date"),
        minute("last").alias("end_minute"),
        (F.col("last") - F.col("onset") + 1).cast("int").alias("duration_minutes"),
    ).filter("start_date < end_date")
