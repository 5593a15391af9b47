"""Data-quality checks on call records: validation, copies, lateness, orphans.

Joins between calls and customers first reduce calls to their distinct
customer ids (an aggregate with partial aggregation), so a customer holding
a large share of the calls never forms one huge join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category
from cdrlake.functions.timecols import whole_seconds_between
from cdrlake.session import checkpoint_root

CALL_TYPES = ("voice", "sms", "data")
SERVICE_TYPES = ("local", "national", "international", "roaming", "premium", "toll_free")

def _reasons():
    """(reason, condition) pairs in the order reasons are reported."""
    start, end = F.col("call_start_time"), F.col("call_end_time")
    return [
        ("customer_missing", F.col("customer_id").isNull()),
        ("start_missing", start.isNull()),
        ("duration_missing", F.col("duration_seconds").isNull()),
        ("duration_negative", F.col("duration_seconds") < 0),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("cost_missing", F.col("cost").isNull()),
        ("unknown_call_type",
         F.coalesce(~norm_category("call_type").isin(*CALL_TYPES), F.lit(True))),
        ("unknown_service_type",
         F.coalesce(~norm_category("service_type").isin(*SERVICE_TYPES), F.lit(True))),
    ]


def with_reasons(cdr: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed rule names joined by ',' ('' when valid)."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _reasons()]
    return cdr.withColumn("reasons", F.concat_ws(",", *parts))


def split_valid(cdr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with their reasons)."""
    tagged = with_reasons(cdr)
    valid = tagged.where(F.col("reasons") == "").drop("reasons")
    quarantine = tagged.where(F.col("reasons") != "")
    return valid, quarantine


def write_validated(cdr: DataFrame, out: str) -> tuple[str, str]:
    """Write ``<out>/valid`` (rows unchanged) and ``<out>/quarantine`` (with reasons).

    Each is written from its own filtered scan, without a copy of the whole table.
    """
    from cdrlake.sources.sinks import write_parquet
    valid, quarantine = split_valid(cdr)
    return write_parquet(valid, f"{out}/valid"), write_parquet(quarantine, f"{out}/quarantine")


def cdr_validation(cdr: DataFrame) -> DataFrame:
    """The quarantine: one row per call breaking a rule, with its reasons."""
    return split_valid(cdr)[1].select("cdr_id", "reasons")


def validation_summary(cdr: DataFrame) -> DataFrame:
    """Calls failing each rule, and each rule's share of all calls.

    One conditional count per rule in a single aggregate (one pass, one
    partial row per task), then unpivoted to one row per rule.
    """
    rules = _reasons()
    counts = cdr.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                       for name, cond in rules])
    rows = F.array(*[F.struct(F.lit(i).cast("int").alias("rule_order"), F.lit(name).alias("rule"),
                              F.col(name).alias("failing_calls"))
                     for i, (name, _) in enumerate(rules, start=1)])
    return counts.select(F.explode(rows).alias("r"), "total").select(
        "r.rule_order", "r.rule", "r.failing_calls",
        F.when(F.col("total") > 0, F.col("r.failing_calls") / F.col("total")).alias("share"))


COPY_FIELDS = ("customer_id", "call_start_time", "call_end_time", "duration_seconds",
               "call_type", "service_type", "cost", "destination_number")


def duplicate_calls(cdr: DataFrame) -> DataFrame:
    """Records stored again under a new id, each pointed to its original.

    Copies agree on every call field, NULL equal to NULL; the original is the
    earliest ``created_at`` (NULL last), ties to the smallest id.  Only hash
    aggregates are used (partial per task, so even a huge group of copies is
    no hot spot): first the copy count and earliest time per group, then,
    over the rows of groups that have copies only, the smallest id at that
    time.  Those rows are checkpointed once, so the calls are read once for
    the group aggregate and once for the join.
    """
    key = list(COPY_FIELDS)

    def keyed(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{tag}{c}") for c in key],
                         *[c for c in df.columns if c not in key])

    def on(tag_left: str, tag_right: str):
        return [F.col(f"{tag_left}{c}").eqNullSafe(F.col(f"{tag_right}{c}")) for c in key]

    groups = (cdr.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"),
                                    F.min("created_at").alias("first_created"))
              .where(F.col("copies") > 1).drop("copies"))
    rows = keyed(cdr.select(*key, "cdr_id", "created_at"), "r_")
    members = rows.join(keyed(groups, "g_"), on("r_", "g_")).select(
        *[f"r_{c}" for c in key], "cdr_id", "created_at", "first_created")
    # Only rows of groups with copies: small, and read twice below.
    checkpoint_root(cdr.sparkSession)
    members = members.checkpoint(eager=True)
    originals = (members.where(F.col("created_at").eqNullSafe(F.col("first_created")))
                 .groupBy(*[f"r_{c}" for c in key])
                 .agg(F.min("cdr_id").alias("original_cdr_id"),
                      F.first("created_at").alias("original_created_at"))
                 .select(*[F.col(f"r_{c}").alias(f"o_{c}") for c in key],
                         "original_cdr_id", "original_created_at"))
    joined = members.join(originals, on("r_", "o_"))
    return (joined.where(F.col("cdr_id") != F.col("original_cdr_id"))
            .select("cdr_id", "original_cdr_id",
                    whole_seconds_between("created_at", "original_created_at")
                    .alias("delay_seconds")))


def late_cdr_audit(cdr: DataFrame, hours: int = 1) -> DataFrame:
    """Calls an aligned ``hours``-long incremental extract would miss.

    Windows are aligned to multiples of ``hours`` since midnight and read at
    their end; a call stored after its window's end is missed.
    """
    if hours <= 0:
        raise ValueError("hours must be positive")
    start = F.col("call_start_time")
    first_hour = F.floor(F.hour(start) / hours) * hours + hours
    window_end = F.to_date(start).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), first_hour.cast("int"), F.lit(0), F.lit(0))
    return (cdr.where(start.isNotNull())
            .select("cdr_id", "created_at", window_end.alias("window_end"))
            .where(F.col("created_at") > F.col("window_end"))
            .select("cdr_id", "window_end",
                    whole_seconds_between("created_at", "window_end").alias("delay_seconds")))


def orphan_calls(cdr: DataFrame, customers: DataFrame) -> DataFrame:
    """Calls whose non-NULL customer id is not on the roster."""
    ids = cdr.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    unknown = ids.join(customers.select("customer_id"), "customer_id", "left_anti")
    return cdr.join(unknown, "customer_id", "left_semi").select("cdr_id", "customer_id")


def silent_customers(customers: DataFrame, cdr: DataFrame,
                     window_start=None, window_end=None) -> DataFrame:
    """Roster customers with no call starting in [window_start, window_end).

    Without bounds every call counts, including those with no start time.
    """
    calls = cdr
    if window_start is not None or window_end is not None:
        from cdrlake.functions.timecols import ntz_literal
        cond = F.col("call_start_time").isNotNull()
        if window_start is not None:
            cond &= F.col("call_start_time") >= ntz_literal(window_start)
        if window_end is not None:
            cond &= F.col("call_start_time") < ntz_literal(window_end)
        calls = calls.where(cond)
    callers = calls.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (customers.join(callers, "customer_id", "left_anti")
            .select("customer_id", "status", "registration_date"))

