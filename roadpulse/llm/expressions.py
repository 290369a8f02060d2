"""Helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII that is neither letter nor digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Size of the field of bits that tells which texts are worth a second look; 8 MB.
FILTER_BITS = 2**26
_BLOCK = 512


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated once per row however often it is used later.

    They come from a generator, whose output the optimizer can't copy into the expressions that use it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def running_total(lengths: Column) -> Column:
    """Inclusive running sums of an array of integers.

    Worked out in blocks, so that an array of millions does not copy itself for each element.
    """
    total = lambda a: F.aggregate(a, F.lit(0).cast("bigint"), lambda x, y: x + F.coalesce(y, F.lit(0)))

    def within(block: Column, start: Column) -> Column:
        sums = F.aggregate(
            block,
            F.array(start),
            lambda done, y: F.concat(done, F.array(F.element_at(done, -1) + F.coalesce(y, F.lit(0)))),
        )
        return F.slice(sums, 2, F.size(block))

    blocks = F.when(F.size(lengths) > 0, F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")))
    return let(
        F.transform(blocks, lambda b: F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))),
        lambda parts: let(
            F.transform(parts, total),
            lambda sums: F.flatten(F.transform(parts, lambda p, i: within(p, total(F.slice(sums, F.lit(1), i))))),
        ),
    )


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern: array of (start, end, value).

    Positions count code points, the end is exclusive and ``value`` is the given group.  An empty array
    where nothing matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(between, found, lambda gap, m: (F.length(gap) + F.length(m)).cast("bigint"))
    located = let(
        F.struct(running_total(steps).alias("ends"), found.alias("found")),
        lambda s: F.zip_with(
            F.transform(s["found"], lambda m, i: F.struct((s["ends"][i] - F.length(m)).alias("start"), s["ends"][i].alias("end"))),
            values,
            lambda p, v: F.struct(p["start"].alias("start"), p["end"].alias("end"), v.alias("value")),
        ),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.coalesce(F.when(text.rlike(pattern), located), none)


def words(text: Column, lower: Callable[[Column], Column] = F.lower) -> Column:
    """Lower-cased words of a text: runs of letters, digits and all that is not ASCII."""
    return F.filter(F.split(lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def shingles(words_: Column, n: int) -> Column:
    """Distinct 64-bit hashes of all runs of ``n`` words; fewer words make one shingle, none make none.

    ``words_`` must be a plain column (see :func:`computed_once`): it is read once per element.
    """
    runs = F.transform(
        F.slice(words_, F.lit(1), F.size(words_) - (n - 1)),
        lambda w, i: F.xxhash64(w, *[F.get(words_, i + k) for k in range(1, n)]),
    )
    none = F.array().cast("array<bigint>")
    whole = F.when(F.size(words_) > 0, F.array(F.xxhash64(F.array_join(words_, " ")))).otherwise(none)
    return F.when(F.size(words_) >= n, F.array_distinct(runs)).otherwise(whole)


def maybe_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is not in ``wanted``, so that few texts are shuffled to find the exact ones.

    The ids are marked in a field of :data:`FILTER_BITS` bits, which is broadcast and has that size for any input.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (at % 8).cast("int"))) != 0
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("bucket")) & marked, "left_semi")
