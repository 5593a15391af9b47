"""Stored tables and the workspace that deletes its own."""

from __future__ import annotations

import os

from cdrlake.sources.staging import SHUFFLE_CLEANUP, Workspace, stored


def test_workspace_deletes_only_its_own_tables(spark):
    outside = stored(spark.range(5), "staging-test")
    with Workspace(spark, "staging-test") as work:
        first, second = work.stored(spark.range(3)), work.stored(spark.range(4).groupBy("id").count())
        assert (first.count(), second.count()) == (3, 4)
        kept = stored(first.join(second, "id"), "staging-test")
        assert os.path.isdir(work.folder.removeprefix("file:"))
    assert not os.path.exists(work.folder.removeprefix("file:"))
    assert (outside.count(), kept.count()) == (5, 3)
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
