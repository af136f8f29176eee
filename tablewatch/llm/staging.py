"""Tables written between the steps of a job, so that no step is computed twice.

They live in the shared folder the cluster names in ``spark.checkpoint.dir``:
an executor that is lost takes none of them with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.session import scratch_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, *ties: str, most: int, total: int, label: str) -> DataFrame:
    """The ``most`` rows of ``df`` with the smallest hashes of ``key``, then by ``key`` and ``ties``.

    ``total`` is about the number of rows. When sorted and limited rows are
    collected, every task sends ``most`` rows to the driver, so its memory
    would grow with the table. Here the tasks choose the rows, and only those
    with small hashes leave their task. Where keys repeat so much that these
    are too few, all rows are looked at.
    """
    place = F.xxhash64(key)
    order = (place, *dict.fromkeys((key, *ties)))
    share = 2 * most / max(1, total)
    if share < 1:
        chosen = staged(df.where(place < int((2 * share - 1) * 2**63)).orderBy(*order).limit(most), label)
        if chosen.count() == most:
            return chosen
    return staged(df.orderBy(*order).limit(most), label)
