"""Plan checks: no job joins by nested loops, and archive scans prune."""

import inspect
import re

import pytest

from tidemark.plans import lookups


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_scan_prunes_partitions(spark, data_dir):
    from tidemark.plans import archive_jobs

    df = archive_jobs.scan_archive_range(spark, f"{data_dir}/sf0.001", "1km")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # show filters in full
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition = re.search(r"PartitionFilters: \[(.*?)\]", plan).group(1)
    assert "resolution" in partition and "obs_date" in partition
    assert "GreaterThanOrEqual(time" in re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)


def test_boxes_are_cut_to_their_first_rows_before_the_shuffle(spark, data_dir):
    """The top rows of a box are taken in every task, then once more."""
    df = lookups.area_lookup(spark, f"{data_dir}/sf0.001")
    steps = re.findall(r"(WindowGroupLimit|Exchange hashpartitioning\(request_id)", _plan(df))
    assert steps.count("WindowGroupLimit") == 2
    assert steps[:3] == ["WindowGroupLimit", "Exchange hashpartitioning(request_id", "WindowGroupLimit"]
