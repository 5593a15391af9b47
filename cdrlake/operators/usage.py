"""Usage analytics over calls: calendars, rankings, roll-ups and rolling sums.

Skew rule used throughout: a single customer may hold a large share of all
calls, so nothing partitions a window by customer over raw calls.  Calls are
first reduced per (customer, day) or per (customer, bucket) with map-side
partial aggregation, and windows then run over those bounded summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.money import exact_sum, money_sum, money_sum_or_zero
from cdrlake.functions.text import norm_category
from cdrlake.functions.timecols import hour_start, month_start


def _is(call_type: str) -> Column:
    return norm_category(F.col("call_type")) == call_type


def daily_revenue_by_service(cdr: DataFrame) -> DataFrame:
    """Calls, revenue and distinct customers per call date and service type."""
    return (cdr.where(F.col("call_start_time").isNotNull())
            .withColumn("call_date", F.to_date("call_start_time"))
            .groupBy("call_date", "service_type").agg(
                F.count(F.lit(1)).alias("calls"),
                money_sum("cost").alias("revenue"),
                F.count_distinct("customer_id").alias("unique_customers")))


def hourly_call_volume(cdr: DataFrame) -> DataFrame:
    """Calls, voice calls, summed seconds and revenue per clock hour of start."""
    return (cdr.where(F.col("call_start_time").isNotNull())
            .withColumn("hour_start", hour_start("call_start_time"))
            .groupBy("hour_start").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_if(_is("voice")).alias("voice_calls"),
                F.coalesce(F.sum(F.col("duration_seconds").cast("long")), F.lit(0))
                .cast("long").alias("total_duration_seconds"),
                money_sum_or_zero("cost").alias("revenue")))


def customer_monthly_bill(cdr: DataFrame) -> DataFrame:
    """Per customer and month of call start: calls, voice minutes, exact amount."""
    voice_seconds = F.when(_is("voice"), F.col("duration_seconds").cast("long"))
    return (cdr.where(F.col("customer_id").isNotNull() & F.col("call_start_time").isNotNull())
            .withColumn("bill_month", month_start("call_start_time"))
            .groupBy("customer_id", "bill_month").agg(
                F.count(F.lit(1)).alias("calls"),
                F.coalesce(F.sum(voice_seconds) / 60.0, F.lit(0.0)).alias("voice_minutes"),
                F.coalesce(exact_sum("cost"), F.lit(0).cast("decimal(20,2)"))
                .cast("decimal(20,2)").alias("amount")))


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit(k)`` runs as a distributed top-k (each task keeps k
    rows); the rank window then sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers_by_spend(cdr: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total spend."""
    per = (cdr.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(money_sum("cost").alias("total_spent"),
                                       F.count(F.lit(1)).alias("total_calls"))
           .where(F.col("total_spent").isNotNull()))
    top = _ranked_top(per, [F.col("total_spent").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "total_spent", "total_calls")


def top_destinations(cdr: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-called destination numbers, as stored."""
    per = (cdr.where(F.col("destination_number").isNotNull())
           .groupBy("destination_number").agg(
               F.count(F.lit(1)).alias("calls"),
               F.count_distinct("customer_id").alias("distinct_callers")))
    top = _ranked_top(per, [F.col("calls").desc(), F.col("destination_number").asc()], k)
    return top.select("rank", "destination_number", "calls", "distinct_callers")


def revenue_rollup(cdr: DataFrame) -> DataFrame:
    """Revenue and calls by (service, call type), per service, and in total.

    The detail level is one shuffle of partial aggregates; the subtotal and
    total levels re-aggregate that small result, which is exact because the
    decimal sums are exact.
    """
    detail = cdr.groupBy("service_type", "call_type").agg(
        exact_sum("cost").alias("rev"), F.count(F.lit(1)).alias("calls"))
    service = detail.groupBy("service_type").agg(
        F.sum("rev").alias("rev"), F.sum("calls").alias("calls"))
    total = detail.agg(F.sum("rev").alias("rev"), F.sum("calls").alias("calls"))
    parts = [
        detail.select(F.lit("detail").alias("level"), "service_type", "call_type", "rev", "calls"),
        service.select(F.lit("service").alias("level"), "service_type",
                       F.lit(None).cast("string").alias("call_type"), "rev", "calls"),
        total.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("service_type"),
                     F.lit(None).cast("string").alias("call_type"), "rev", "calls"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("level", "service_type", "call_type",
                      F.col("rev").cast("double").alias("revenue"),
                      F.col("calls").cast("long").alias("calls"))


def daily_active_customers(cdr: DataFrame) -> DataFrame:
    """Distinct calling customers and calls per day."""
    return (cdr.where(F.col("call_start_time").isNotNull())
            .withColumn("call_date", F.to_date("call_start_time"))
            .groupBy("call_date").agg(
                F.count_distinct("customer_id").alias("active_customers"),
                F.count(F.lit(1)).alias("calls")))


def duration_percentiles(cdr: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of call duration per call type.

    ``percentile_disc`` keeps a map of value counts per group, so memory grows
    with the number of distinct durations, not with the number of calls.
    """
    names = ["p" + str(q).split(".")[1].ljust(2, "0")[:2] if q < 1 else "p100" for q in quantiles]
    aggs = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY duration_seconds)")
            .cast("int").alias(n) for q, n in zip(quantiles, names)]
    return (cdr.where(F.col("duration_seconds").isNotNull())
            .groupBy("call_type")
            .agg(F.count(F.lit(1)).alias("calls_with_duration"), *aggs))


def customer_first_last_call(cdr: DataFrame) -> DataFrame:
    """Per customer: first and last call start, distinct active days, calls."""
    return (cdr.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.min("call_start_time").alias("first_call"),
                F.max("call_start_time").alias("last_call"),
                F.count_distinct(F.to_date("call_start_time")).alias("active_days"),
                F.count(F.lit(1)).alias("calls")))


def rolling_7day_spend(cdr: DataFrame, days: int = 7) -> DataFrame:
    """Per customer and calling day: spend and calls over that day and the 6 before.

    Calls are reduced to one row per (customer, day) first; the range window
    then holds at most one row per calendar day of a customer.
    """
    daily = (cdr.where(F.col("customer_id").isNotNull() & F.col("call_start_time").isNotNull())
             .withColumn("call_date", F.to_date("call_start_time"))
             .groupBy("customer_id", "call_date").agg(
                 exact_sum("cost").alias("spend"), F.count(F.lit(1)).alias("calls"))
             .withColumn("day_no", F.datediff("call_date", F.lit("1970-01-01").cast("date"))))
    w = Window.partitionBy("customer_id").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "customer_id", "call_date",
        F.coalesce(F.sum("spend").over(w).cast("double"), F.lit(0.0)).alias("spend_7d"),
        F.sum("calls").over(w).cast("long").alias("calls_7d"))


def customer_service_mix(cdr: DataFrame) -> DataFrame:
    """Per customer and service: calls, revenue and share of the customer's revenue."""
    per = (cdr.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "service_type").agg(
               F.count(F.lit(1)).alias("calls"), exact_sum("cost").alias("rev")))
    # One row per (customer, service): a customer window holds a handful of rows.
    total = F.sum("rev").over(Window.partitionBy("customer_id"))
    share = F.when(total != 0, F.col("rev").cast("double") / total.cast("double"))
    return per.select("customer_id", "service_type", "calls",
                      F.col("rev").cast("double").alias("revenue"),
                      share.alias("revenue_share"))


def cost_outliers(cdr: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Voice calls priced more than ``sigmas`` standard deviations above their service's mean.

    The per-service statistics are a small aggregate joined back on the
    service; with one row per service type it is always small enough to broadcast.
    """
    considered = (cdr.where(_is("voice") & (F.col("duration_seconds") > 0)
                            & F.col("cost").isNotNull() & F.col("service_type").isNotNull())
                  .select("cdr_id", "service_type",
                          (F.col("cost").cast("double")
                           / (F.col("duration_seconds").cast("double") / 60.0))
                          .alias("cost_per_minute")))
    stats = considered.groupBy("service_type").agg(
        F.avg("cost_per_minute").alias("group_mean"),
        F.stddev_samp("cost_per_minute").alias("group_stddev"))
    joined = considered.join(F.broadcast(stats), "service_type")
    return (joined.where(F.col("group_stddev").isNotNull()
                         & (F.col("cost_per_minute")
                            > F.col("group_mean") + sigmas * F.col("group_stddev")))
            .select("cdr_id", "service_type", "cost_per_minute", "group_mean", "group_stddev"))
