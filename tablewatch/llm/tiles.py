"""Pairing of tiles for operators that compare all rows of a group with each other.

Rows are packed into tiles of bounded size, one row per tile. Every tile is
sent once to each pair it takes part in, and pairs are dealt over the cluster
by their own key, so the work of one large group spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(tiles: DataFrame) -> DataFrame:
    """All pairs of comparable tiles, each tile with itself included.

    ``tiles`` has ``band``, ``tile`` (its number within the band), ``first``
    and ``last`` (the range of tiles of the band it is compared with, a
    relation that must hold both ways) and ``content``. Returns ``band, low,
    high, a, b`` with ``low <= high`` and the contents of both tiles.
    """
    key = ["band", "low", "high"]
    a = tiles.select(
        "band", F.col("tile").alias("low"), F.explode(F.sequence("tile", "last")).alias("high"), F.col("content").alias("a")
    )
    b = tiles.select(
        "band", F.explode(F.sequence("first", "tile")).alias("low"), F.col("tile").alias("high"), F.col("content").alias("b")
    )
    # A collected tile may come in another order each time it is computed.
    same = F.when(F.col("low") == F.col("high"), F.col("a")).otherwise(F.col("b"))
    return a.join(b, key).select(*key, "a", same.alias("b"))
