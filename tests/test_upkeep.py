"""Revenue assurance, erasure, repair, cell capacity and travel against expected-result SQL and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdrlake.functions.timecols import epoch_micros
from cdrlake.operators import assurance, capacity, erasure, travel
from cdrlake.plans import upkeep
from cdrlake.plans import upkeep_queries as q
from cdrlake.sources.tables import read_calls, read_customers, read_table
from tests.compare import assert_same_rows

CASES = [
    (q.revenue_assurance, q.REVENUE_ASSURANCE_SQL),
    (q.erase_customers, q.ERASE_CUSTOMERS_SQL),
    (q.cell_capacity_plan, q.CELL_CAPACITY_PLAN_SQL),
    (q.region_travel, q.REGION_TRAVEL_SQL),
]
NOW = dt.datetime(2025, 4, 1)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, sf001, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def rows(table):
    return sorted(map(str, table.collect()))


def test_logging_attempts_again_changes_only_not_recorded(spark, odd):
    cdr, attempts = read_calls(spark, odd), read_table(spark, odd, "call_attempts")
    again = attempts.unionByName(attempts.withColumn("attempt_id", F.col("attempt_id") + 10**9))
    once, twice = (assurance.assurance_report(assurance.assurance_cases(cdr, a)) for a in (attempts, again))
    other = F.col("finding") != "not_recorded"
    assert rows(once.where(other)) == rows(twice.where(other))
    assert 2 * once.where(~other).agg(F.sum("cases")).first()[0] == twice.where(~other).agg(F.sum("cases")).first()[0]


def test_erasure_keeps_counts_and_revenue(spark, odd, scratch_dir):
    cdr, customers = read_calls(spark, odd), read_customers(spark, odd)
    calls = upkeep.erase_closed_customers(cdr, customers, scratch_dir)
    sums = F.count(F.lit(1)), F.sum("cost")
    assert calls.agg(*sums).first() == cdr.agg(*sums).first()
    closed = customers.where(erasure.is_closed())
    assert closed.count() > 0
    assert calls.join(closed, "customer_id", "left_semi").isEmpty()
    roster = spark.read.parquet(f"{scratch_dir}/customers")
    assert rows(roster) == rows(customers.join(closed, "customer_id", "left_anti").select(*customers.columns))
    same, everyone = erasure.without_customers(cdr, customers, F.lit(False))
    assert rows(same) == rows(cdr) and everyone.count() == customers.count()


def test_repair_of_an_empty_lake_and_an_empty_source(spark, sf001, scratch_dir):
    source = read_calls(spark, sf001)
    assert upkeep.repair_missed_calls(spark, source.limit(0), scratch_dir, NOW).isEmpty()
    assert upkeep.repair_missed_calls(spark, source, scratch_dir, NOW).agg(F.sum("landed_now")).first()[0] == source.count()


def test_channels_follow_the_formula(spark):
    def plain(traffic):
        blocked, n = 1.0, 0
        while blocked > 0.01:
            n += 1
            blocked = traffic * blocked / (n + traffic * blocked)
        return n

    values = [1e-9, 0.01, 0.0102, 0.5, 1.0, 3.7, 20.0, 100.0, 2500.0]
    got = spark.createDataFrame([(v,) for v in values], "t double").select("t", capacity.channels_needed(F.col("t")).alias("n"))
    assert {r.t: r.n for r in got.collect()} == {v: plain(v) for v in values}


def test_seeing_a_customer_again_in_place_changes_nothing(spark, odd):
    """Bucket width doesn't matter either."""
    cdr, attempts = read_calls(spark, odd), read_table(spark, odd, "call_attempts")
    cells, customers = read_table(spark, odd, "cells"), read_customers(spark, odd)
    expected = rows(travel.region_travel(cdr, attempts, cells, customers))
    # The same attempt again under the next id: ids are spread out first.
    ids = attempts.withColumn("attempt_id", F.col("attempt_id") * 2)
    again = ids.unionByName(ids.withColumn("attempt_id", F.col("attempt_id") + 1))
    assert rows(travel.region_travel(cdr, again, cells, customers, bucket_seconds=86400)) == expected
    assert attempts.where(epoch_micros("attempted_at").isNull()).isEmpty()
