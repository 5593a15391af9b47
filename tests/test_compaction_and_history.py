"""Merging of snapshot runs and the roster history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cdrlake.plans.history import HISTORY_SCHEMA, apply_roster, record_roster


def test_history_laws(spark, scratch_dir):
    """Made-up rosters: 'a' changes its plan and back, 'b' leaves and returns, 'c' has missing values."""
    days = [dt.date(2025, month, 1) for month in (1, 2, 3, 4)]
    rosters = [[("a", "x", "on"), ("b", "x", "on"), ("c", None, None)], [("a", "y", "on"), ("c", None, None)],
               [("a", "x", "on"), ("b", "x", "on"), ("c", None, None)], [("a", "x", "on"), ("b", "x", "on"), ("c", None, "on")]]
    frames = [spark.createDataFrame(rows, "customer_id string, plan_type string, status string") for rows in rosters]
    path = None
    for day, roster in zip(days, frames):
        path = record_roster(spark, scratch_dir, roster, day, path)
    history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    rows = set(map(tuple, history.collect()))
    a, b, c, d = days
    assert rows == {("a", "x", "on", a, b), ("a", "y", "on", b, c), ("a", "x", "on", c, None), ("b", "x", "on", a, b),
                    ("b", "x", "on", c, None), ("c", None, None, a, d), ("c", None, "on", d, None)}
    for day, roster in zip(days, rosters):
        assert {r[:3] for r in rows if r[3] <= day and (r[4] is None or day < r[4])} == set(roster)
    assert set(map(tuple, apply_roster(history, frames[-1], d).collect())) == rows
