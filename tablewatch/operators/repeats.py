"""Repeated whole rows, found without shuffling the rows that occur once.

Two hashes of every row are counted first. Those that occur more than once
set bits in a filter of fixed size, which is sent to all tasks; only rows that
meet a set bit are then grouped on all their columns. So the large majority of
rows travels as sixteen bytes, the result is exact, and copies still collapse
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import clean, is_float, quote

# 2 ** 24 bits are at most 262,144 words of 64 bits to broadcast.
FILTER_BITS = 1 << 24
SALT = "second hash"


def cleaned_columns(df: DataFrame) -> list[Column]:
    """Every column, with NaN turned into NULL in float columns, names kept."""
    return [
        clean(F.col(quote(f.name)), f.dataType).alias(f.name) if is_float(f.dataType)
        else F.col(quote(f.name))
        for f in df.schema.fields
    ]


def suspected_repeats(df: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """All rows that occur more than once, NaN turned into NULL, and few others."""
    rows = df.select(*cleaned_columns(df))
    names = [quote(c) for c in df.columns]
    first = F.xxhash64(*names)
    bit = F.pmod(F.col("_hash"), F.lit(filter_bits))
    word, mask = F.floor(bit / 64).cast("bigint"), F.expr(f"shiftleft(1L, cast(pmod(_hash, {filter_bits}) % 64 as int))")
    repeated = (
        rows.select(first.alias("_hash"), F.xxhash64(F.lit(SALT), *names).alias("_other"))
        .groupBy("_hash", "_other").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    words = repeated.groupBy(word.alias("_set_word")).agg(F.bit_or(mask).alias("_set_bits"))
    marked = rows.withColumn("_hash", first)
    met = marked.join(F.broadcast(words), word == F.col("_set_word"))
    return met.where(F.col("_set_bits").bitwiseAND(mask) != 0).select(*names)


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each whole row that occurs more than once, with its number of copies.

    NULL equals NULL and NaN, and NaN is shown as NULL.
    """
    groups = suspected_repeats(df).groupBy(*[quote(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count_name))
    return groups.where(F.col(quote(count_name)) > 1)
