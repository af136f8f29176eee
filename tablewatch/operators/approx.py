"""Approximate forms of the engagement and quality statistics for very large inputs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
task builds a fixed-size sketch and only sketches are shuffled, so memory no
longer grows with the number of distinct users. Quantiles use Spark's
mergeable quantile summaries (``percentile_approx``), with the rank error set
by ``accuracy``. The sampled profile reads a Bernoulli sample of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import finite, missing, quote
from tablewatch.operators.engagement import VIEW_TYPE, product_activity

# Relative standard deviation of the distinct-count sketches; 1% keeps three
# standard deviations inside a 3% error band.
SKETCH_RSD = 0.01
# Base-2 logarithm of the number of registers of a viewer sketch.
VIEWER_SKETCH_SIZE = 14


def approx_monthly_active_users(log: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct known users with product activity per month."""
    return product_activity(log).groupBy("year_month").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("mau_estimate")
    )


def approx_product_unique_views(log: DataFrame, view_type: str = VIEW_TYPE) -> DataFrame:
    """Estimated distinct viewers per (month, product).

    Most groups are small, where this sketch counts exactly up to rounding.
    """
    return (
        product_activity(log)
        .where(F.col("activity_type") == F.lit(view_type))
        .groupBy("year_month", "product_id")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", VIEWER_SKETCH_SIZE)), F.lit(0)).cast("double").alias("unique_views_estimate"))
    )


def approx_top_products(log: DataFrame, k: int = 3) -> DataFrame:
    """Each month's ``k`` products with the highest estimated viewer counts."""
    from pyspark.sql import Window

    est = approx_product_unique_views(log).where(F.col("year_month").isNotNull())
    w = Window.partitionBy("year_month").orderBy(
        F.col("unique_views_estimate").desc(), F.col("product_id").asc()
    )
    return est.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def approx_quantiles(
    df: DataFrame, key: str, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per ``key``: count of finite values and approximate quantiles ``p50``, ``p90``...

    The rank error is at most ``1 / accuracy`` of the group's count.
    """
    v = F.col(quote(col)).cast("double")
    good = df.where(F.col(quote(key)).isNotNull() & finite(v))
    names = [f"p{int(round(q * 100))}" for q in qs]
    agg = good.groupBy(quote(key)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(v, list(qs), accuracy).alias("_q"),
    )
    return agg.select(quote(key), "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sampled_quality_profile(
    sl: DataFrame, null_col: str = "sensor_id", value_col: str = "reading",
    fraction: float = 0.1, seed: int | None = None,
) -> DataFrame:
    """Profile estimates from a Bernoulli sample: rows, missing rate, mean and deviation."""
    s = sl.sample(withReplacement=False, fraction=fraction, seed=seed)
    c = F.col(quote(value_col))
    x = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return s.agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("row_count_estimate"),
        F.try_divide(F.count_if(F.col(quote(null_col)).isNull()), F.count(F.lit(1))).cast("double").alias("null_rate"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stddev"),
    )
