"""Streaming jobs: final results equal the batch answers, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cdrlake.plans import call_reports, stream_queries
from cdrlake.sources.tables import read_calls
from cdrlake.streaming import calls as sc
from cdrlake.streaming import metrics as sm
from cdrlake.streaming.batches import BatchTable
from cdrlake.streaming.spend import spend_limit_stream
from tests.compare import assert_same_rows


def test_landing_resumes_with_what_is_new(spark, sf001, scratch_dir):
    """Calls arrive between the runs; a run with nothing new repeats nothing."""
    calls = read_calls(spark, sf001)
    source = sc.StreamSource(f"{scratch_dir}/src", recursive=True)
    for part, expected in ((0, calls.where("cdr_id % 2 = 0").count()), (1, calls.count()), (None, calls.count())):
        if part is not None:
            calls.where(F.col("cdr_id") % 2 == part).coalesce(1).write.parquet(f"{scratch_dir}/src/{part}")
        landed = sc.land_calls_stream(spark, source, f"{scratch_dir}/landed", f"{scratch_dir}/ckpt")
        assert landed.count() == landed.select("cdr_id").distinct().count() == expected
    assert "call_date" in landed.columns


def test_stream_landing_query_matches_table(spark, odd):
    assert_same_rows(stream_queries.cdr_stream_landing(spark, odd)
                     .select(*read_calls(spark, odd).columns, "call_date"),
                     stream_queries.CDR_STREAM_LANDING_SQL, odd)


def test_service_revenue_stream_restart_keeps_totals(spark, sf001, scratch_dir):
    """Stop after part of the data, add the rest, restart: totals are exact."""
    src = os.path.join(scratch_dir, "src")
    calls = read_calls(spark, sf001).withColumn("__p", F.pmod(F.col("cdr_id"), F.lit(3)))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    source = sc.StreamSource(src, "*.parquet", max_files_per_trigger=1, recursive=True)
    for i in range(3):
        calls.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(f"{src}/p{i}")
        got = sc.service_revenue_stream(spark, source, out, ckpt)
    # A further restart with nothing new changes nothing.
    got = sc.service_revenue_stream(spark, source, out, ckpt)
    assert_same_rows(got, call_reports.REVENUE_BY_SERVICE_SQL, sf001)


def test_hourly_usage_counts_late_rows(spark, odd):
    assert_same_rows(stream_queries.cdr_stream_hourly_usage(spark, odd),
                     stream_queries.CDR_STREAM_HOURLY_USAGE_SQL, odd)


def test_metric_last_value_stream(spark, odd):
    assert_same_rows(stream_queries.metric_stream_last_value(spark, odd),
                     stream_queries.METRIC_STREAM_LAST_VALUE_SQL, odd)


def test_metric_last_value_stream_restart_and_out_of_order(spark, odd, scratch_dir):
    """Newer samples arrive first; a restart consumes the older ones, which must not win."""
    from cdrlake.plans.stream_queries import METRIC_STREAM_LAST_VALUE_SQL
    samples = spark.read.parquet(f"{odd}/metric_samples.parquet")
    cut = samples.agg(F.percentile_approx(F.unix_micros(F.col("ts").cast("timestamp")), 0.5)).first()[0]
    newer = samples.where(F.unix_micros(F.col("ts").cast("timestamp")) >= cut)
    older = samples.where(F.unix_micros(F.col("ts").cast("timestamp")) < cut)
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    source = sc.StreamSource(src, "*.parquet", recursive=True)
    newer.coalesce(1).write.parquet(f"{src}/a")
    sm.last_value_stream(spark, source, out, ckpt)
    older.coalesce(1).write.parquet(f"{src}/b")
    got = sm.last_value_stream(spark, source, out, ckpt)
    assert_same_rows(got, METRIC_STREAM_LAST_VALUE_SQL, odd)


def test_hourly_usage_late_rows_update_earlier_windows_across_restart(spark, sf001, scratch_dir):
    """The second arrival holds calls of every hour: earlier windows are updated."""
    calls = read_calls(spark, sf001).withColumn("__p", F.pmod(F.col("cdr_id"), F.lit(2)))
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    source = sc.StreamSource(src, "*.parquet", recursive=True)
    for i in range(2):
        calls.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(f"{src}/p{i}")
        got = sc.hourly_usage_stream(spark, source, out, ckpt)
    assert_same_rows(got, stream_queries.CDR_STREAM_HOURLY_USAGE_SQL, sf001)


def test_landing_of_an_empty_table(spark, sf001, scratch_dir):
    calls = spark.read.parquet(f"{sf001}/cdr_records.parquet")
    calls.limit(0).write.parquet(f"{scratch_dir}/cdr_records.parquet")
    landed = stream_queries.cdr_stream_landing(spark, scratch_dir)
    assert landed.count() == 0 and landed.columns == [*calls.columns, "call_date"]


def test_batch_table_reads_few_folders(spark, scratch_dir):
    """Keys not seen since the last merge stay; a batch tried again replaces its own rows only."""
    table = BatchTable(f"{scratch_dir}/t", ("k",), "k string, v int", merge_every=3)
    assert table.current(spark).isEmpty()
    expected = {}
    for batch in range(8):
        for attempt in (100, batch):
            changed = {f"only{batch}": attempt, None: attempt}
            table.write(spark.createDataFrame(list(changed.items()), "k string, v int"), batch)
        expected |= changed
        assert {r.k: r.v for r in table.current(spark).collect()} == expected
    assert len({os.path.dirname(f) for f in table.current(spark).inputFiles()}) == 2  # batches 6 and 7


def test_spend_alerts_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert assert_same_rows(stream_queries.spend_limit_alerts(spark, folder), stream_queries.SPEND_LIMIT_ALERTS_SQL, folder) > 0


def test_spend_alerts_do_not_depend_on_batches(spark, odd, scratch_dir):
    """Five arrivals in order, one batch each, with a restart between them."""
    order = Window.orderBy(F.col("created_at").asc_nulls_last(), "cdr_id")
    calls = read_calls(spark, odd).withColumn("part", F.ntile(5).over(order)).cache()
    source = sc.StreamSource(f"{scratch_dir}/src", recursive=True, declared_schema=read_calls(spark, odd).schema)
    for part in range(1, 6):
        calls.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch_dir}/src/{part}")
        got = spend_limit_stream(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", stream_queries.SPEND_LIMIT, merge_every=2)
    calls.unpersist()
    assert_same_rows(got, stream_queries.SPEND_LIMIT_ALERTS_SQL, odd)
