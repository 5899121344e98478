"""Readers of a republished table only ever see a complete version."""

import os

import pytest

from pitchlake.sources.versions import VERSIONS_KEPT, PublishedTable, read_published


def test_newest_complete_version_is_read(spark, scratch):
    table, last = PublishedTable(scratch), VERSIONS_KEPT + 2
    for n in range(last):
        table.publish(spark.range(n), n)
    folder = scratch.removeprefix("file:")
    assert len(os.listdir(folder)) == VERSIONS_KEPT
    assert read_published(spark, scratch).count() == last - 1
    # made up for the test: a write that was stopped before its end
    spark.range(99).write.parquet(f"{scratch}/version-{last:012d}-cut")
    os.remove(f"{folder}/version-{last:012d}-cut/_SUCCESS")
    assert read_published(spark, scratch).count() == last - 1


def test_versions_of_an_earlier_run_stay(spark, scratch):
    PublishedTable(scratch).publish(spark.range(1), 0)
    rerun = PublishedTable(scratch)
    for n in range(1, VERSIONS_KEPT + 3):
        rerun.publish(spark.range(n), n)
    assert len(os.listdir(scratch.removeprefix("file:"))) == VERSIONS_KEPT + 1


def test_nothing_published(spark, scratch):
    os.makedirs(scratch.removeprefix("file:"))
    with pytest.raises(FileNotFoundError):
        read_published(spark, scratch)
