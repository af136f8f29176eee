"""Monthly engagement metrics over an activity log.

The log has one row per delivered event with ``activity_timestamp``,
``user_id``, ``product_id`` and ``activity_type``. Each stage below is a plain
DataFrame function so callers can reuse the intermediate relations, and the
report composes them.

Two populations are deliberate: active users, mean activity and top products
see only rows that name a product, while cohorts and returns see the whole log.
Nothing is deduplicated; a repeated row counts as another activity.

Scale notes: every distinct count is planned by Spark as a two-level
aggregation whose first level groups by the distinct key as well, so a single
very active user or product never lands in one task unaggregated. The per-month
relations are bounded by the number of months (and the product catalogue), so
joining them is cheap and adaptive execution broadcasts them from measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import month_start
from tablewatch.operators.ranking import distributed_rank

VIEW_TYPE = "view_product"


def product_activity(log: DataFrame, ts_col: str = "activity_timestamp") -> DataFrame:
    """Rows that name a product, projected to month, user, product and type.

    The filter sits on the bare column so it reaches the Parquet scan as a
    pushed ``IsNotNull`` predicate.
    """
    return log.where(F.col("product_id").isNotNull()).select(
        month_start(F.col(ts_col)).alias("year_month"),
        "user_id",
        "product_id",
        "activity_type",
    )


def user_month_activity(activity: DataFrame) -> DataFrame:
    """Product activities and distinct products per (month, user); NULLs form groups."""
    return activity.groupBy("year_month", "user_id").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def monthly_active_users(user_months: DataFrame) -> DataFrame:
    """Distinct non-NULL users per month, from ``user_month_activity``.

    ``user_month_activity`` already holds one row per user and month, so a
    plain count of non-NULL users is the distinct count without a second
    distinct aggregation.
    """
    return user_months.groupBy("year_month").agg(F.count("user_id").alias("mau"))


def user_months_all(log: DataFrame, ts_col: str) -> DataFrame:
    """Distinct (user, month) pairs of known users over the whole log; month may be NULL."""
    return (
        log.where(F.col("user_id").isNotNull())
        .select("user_id", month_start(F.col(ts_col)).alias("year_month"))
        .distinct()
    )


def first_activity_month(log: DataFrame, ts_col: str = "activity_timestamp") -> DataFrame:
    """Each user's earliest activity month over the whole log; the NULL user is one row."""
    return log.groupBy("user_id").agg(
        F.min(month_start(F.col(ts_col))).alias("first_activity_month")
    )


def returning_users(log: DataFrame, ts_col: str = "activity_timestamp") -> DataFrame:
    """Whether each known user was active in the calendar month right after their first."""
    return returning_users_from_months(user_months_all(log, ts_col))


def returning_users_from_months(months: DataFrame) -> DataFrame:
    """``returning_users`` from distinct (user_id, year_month) pairs of known users.

    One aggregation per user keeps the first month and the set of the user's
    months; the user returned when that set holds the month after the first.
    The set is bounded by the number of months the log spans, never by how
    active the user is, and the pairs are read once instead of being joined
    to themselves.
    """
    per_user = months.groupBy("user_id").agg(
        F.min("year_month").alias("first_activity_month"),
        F.collect_set("year_month").alias("_months"),
    )
    nxt = F.add_months(F.col("first_activity_month"), 1)
    return per_user.select(
        "user_id",
        "first_activity_month",
        F.coalesce(F.array_contains("_months", nxt), F.lit(False)).alias("returned"),
    )


def cohort_retention(returning: DataFrame) -> DataFrame:
    """Cohort size and next-month returners per first month; a NULL month is one row."""
    return returning.groupBy(F.col("first_activity_month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("returned")).alias("returning_users"),
    )


def rate(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, 0 when ``whole`` is NULL or 0."""
    return F.coalesce(
        F.lit(100.0) * part.cast("double") / F.nullif(whole, F.lit(0)).cast("double"),
        F.lit(0.0),
    )


def retention_rate(mau: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Retention percentage for each month of ``mau``; 0 without a matching cohort."""
    c = cohorts.select(
        F.col("year_month").alias("_cm"), "new_users", "returning_users"
    )
    return mau.join(c, mau["year_month"] == c["_cm"], "left").select(
        "year_month",
        rate(F.col("returning_users"), F.col("new_users")).alias("retention_rate"),
    )


def avg_activities_per_user(user_months: DataFrame) -> DataFrame:
    """Mean product activities per (month, user) group; the NULL user is a group."""
    return user_months.groupBy("year_month").agg(
        F.avg("total_activities").cast("double").alias("avg_activities_per_user")
    )


def product_unique_views(activity: DataFrame, view_type: str = VIEW_TYPE) -> DataFrame:
    """Distinct non-NULL viewers per (month, product), exact type match."""
    return (
        activity.where(F.col("activity_type") == F.lit(view_type))
        .groupBy("year_month", "product_id")
        .agg(F.count_distinct("user_id").alias("unique_views"))
    )


def _rank_window():
    return Window.partitionBy("year_month").orderBy(
        F.col("unique_views").desc(), F.col("product_id").asc_nulls_last()
    )


def product_rank(views: DataFrame) -> DataFrame:
    """Rank products within each month by viewers, ties by ascending product id.

    The whole catalogue is sorted across the cluster, so a month may hold more
    products than one task can sort.
    """
    order = (F.col("unique_views").desc(), F.col("product_id").asc_nulls_last())
    return distributed_rank(views, ("year_month",), order)


def top_products(views: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked products of each month.

    The rank filter right above the window lets Spark insert a
    ``WindowGroupLimit`` that keeps only ``k`` rows per month before the
    shuffle, so the window never sorts a whole month's catalogue in one task.
    """
    return views.withColumn("rank", F.row_number().over(_rank_window())).where(F.col("rank") <= k)


def top_product_arrays(top: DataFrame) -> DataFrame:
    """Each month's top products and viewer counts as parallel arrays in rank order.

    Groups hold at most ``k`` rows, so the collected list is bounded.
    """
    ranked = F.sort_array(
        F.collect_list(F.struct("rank", "product_id", "unique_views"))
    )
    return top.groupBy("year_month").agg(ranked.alias("_top")).select(
        "year_month",
        F.transform("_top", lambda s: s["product_id"]).alias("top_3_products"),
        F.transform("_top", lambda s: s["unique_views"]).alias("top_3_view_counts"),
    )


def engagement_report(
    log: DataFrame,
    k: int = 3,
    view_type: str = VIEW_TYPE,
    ts_col: str = "activity_timestamp",
) -> DataFrame:
    """The monthly report: MAU, retention, mean activity and the top ``k`` products.

    One row per month with product activity (NULL month last). Months that have
    cohorts but no product rows do not appear; their cohorts are still counted.
    """
    activity = product_activity(log, ts_col)
    return assemble_report(
        user_month_activity(activity),
        product_unique_views(activity, view_type),
        user_months_all(log, ts_col),
        k,
    )


def assemble_report(
    user_months: DataFrame, views: DataFrame, cohort_months: DataFrame, k: int = 3
) -> DataFrame:
    """Build the report from its three grains.

    ``user_months`` holds (year_month, user_id, total_activities) of product
    rows, ``views`` (year_month, product_id, unique_views) and
    ``cohort_months`` the distinct (user_id, year_month) pairs of the whole
    log. All three are far smaller than the log, which is what lets the
    incremental job keep them as state and rebuild the report from them.

    Active users and mean activity come from one aggregation of
    ``user_months``, and cohort counts are joined to it directly, so each
    grain is computed once: over a log the report reads it three times.
    """
    monthly = user_months.groupBy("year_month").agg(
        F.count("user_id").alias("mau"),
        F.avg("total_activities").cast("double").alias("_avg"),
    )
    cohorts = cohort_retention(returning_users_from_months(cohort_months)).select(
        F.col("year_month").alias("_cm"), "new_users", "returning_users"
    )
    tops = top_product_arrays(top_products(views, k)).withColumnRenamed("year_month", "_tm")
    # Plain equality joins: the NULL month row matches no cohort and no top list.
    out = (
        monthly.join(cohorts, monthly["year_month"] == cohorts["_cm"], "left")
        .join(tops, monthly["year_month"] == tops["_tm"], "left")
        .withColumn("retention_rate", rate(F.col("returning_users"), F.col("new_users")))
        .withColumn(
            "avg_activities_per_user",
            F.when(F.col("year_month").isNotNull(), F.col("_avg")),
        )
    )
    return out.select(
        "year_month",
        "mau",
        "retention_rate",
        "avg_activities_per_user",
        "top_3_products",
        "top_3_view_counts",
    ).orderBy(F.col("year_month").asc_nulls_last())


def cohort_retention_matrix(
    log: DataFrame, horizon: int = 12, ts_col: str = "activity_timestamp"
) -> DataFrame:
    """Share of each monthly cohort active 1 to ``horizon`` months after its first month.

    Offsets run only while the cohort month plus the offset is not after the
    log's latest month, which enters as a scalar subquery (one value, no join).
    Each user's months become offsets from the user's first month in one
    per-user aggregation (the month set is bounded by the log's span); offset
    0 is every user's first month, so its count is the cohort size and the
    pairs are read once.
    """
    months = user_months_all(log, ts_col).where(F.col("year_month").isNotNull())
    last_month = log.select(F.max(month_start(F.col(ts_col)))).scalar()
    per_user = months.groupBy("user_id").agg(
        F.min("year_month").alias("cohort"), F.collect_set("year_month").alias("_months")
    )
    offsets = (
        per_user.select(
            "cohort",
            F.explode(
                F.transform("_months", lambda m: F.months_between(m, F.col("cohort")).cast("int"))
            ).alias("months_after"),
        )
        .where(F.col("months_after") <= horizon)
        .groupBy("cohort", "months_after")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    per_cohort = offsets.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("months_after", "active_users"))).alias("_counts")
    )
    grid = per_cohort.select(
        "cohort",
        F.col("_counts")[0].alias("cohort_size"),
        "_counts",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_after"),
    ).where(F.add_months(F.col("cohort"), F.col("months_after")) <= last_month)
    active = F.coalesce(F.col("_counts")[F.col("months_after")], F.lit(0))
    return grid.select(
        F.col("cohort").alias("year_month"),
        F.col("months_after").cast("int").alias("months_after"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        active.cast("bigint").alias("active_users"),
        rate(active, F.col("cohort_size")).alias("rate"),
    )
