"""Tests that physical plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from backthen import Calendar, asof, asof_join, snapshot, snapshot_series, timeline
from backthen.operators.changes import apply_changes
from backthen.operators.intervals import validity_intervals
from backthen.operators.lookup import with_retention_tier
from backthen.operators.overlap import overlaps
from backthen.operators.skew import Crowds
from backthen.operators.snapshots import snapshot_outer
from backthen.register.directory import JOBS
from backthen.register.tables import YEAR_END_2020, Register
from backthen.stores.catalog import bucketed_snapshot, publish_bucketed
from tests.support import as_multiset, day, physical_plan, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.endswith(
        (
            "audits",
            "estimates",
            "links",
            "lookups",
            "periods",
            "reports",
            "requests",
            "snapshots",
        )
    )
]


def count(operator: str, df: DataFrame) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", physical_plan(df), re.MULTILINE))


@pytest.fixture(scope="module")
def histories(spark, data_dir):
    return Register(spark, f"{data_dir}/sf0.001").histories(
        "stud_fam", "stud_rost", "stud_status"
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, data_dir, name):
    plan = physical_plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_snapshot_uses_one_filtered_scan_and_one_shuffle_per_history(histories):
    df = snapshot(histories, YEAR_END_2020)
    assert [count(name, df) for name in ("Scan", "Exchange", "SortMergeJoin")] == [
        3,
        3,
        2,
    ]
    assert (
        len(
            re.findall(
                r"PushedFilters: .*LessThanOrEqual\(\w+,2020-06-15\)", physical_plan(df)
            )
        )
        == 3
    )
    assert len(re.findall(r"rank\(t#\d+\), 1, Partial", physical_plan(df))) == 3


def test_mirrored_snapshot_uses_one_scan_and_one_shuffle_per_history(histories):
    df = snapshot(histories, YEAR_END_2020, mirror=True)
    assert [count(name, df) for name in ("Scan", "Exchange", "SortMergeJoin")] == [
        3,
        3,
        2,
    ]


def test_hot_keys_add_only_filtered_scans_and_no_value_shuffles(histories):
    plan = physical_plan(snapshot(histories[:2], YEAR_END_2020, heavy=[1, 2]))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert [
        schema.count(":") for filters, schema in scans if "In(id_stud" not in filters
    ] == [3, 3]
    assert len(re.findall(r"\) Exchange\nInput .*(?:fam|rost)#", plan)) == 2


def test_snapshot_as_known_reads_materialized_latest_changes_instead_of_feed(
    spark, data_dir
):
    plan = physical_plan(JOBS["snapshot_as_known"](spark, f"{data_dir}/sf0.001"))
    assert "stud_changes" not in plan and plan.count("Join type: LeftAnti") == 2


def test_longer_calendar_adds_no_scans_or_shuffles(spark, histories):
    calendars = (Calendar(spark, map(day, range(n))) for n in (2, 900))
    short_df, long_df = (snapshot_series(histories, calendar) for calendar in calendars)
    assert count("Scan", short_df) == count("Scan", long_df) == 6
    assert count("Exchange", short_df) == count("Exchange", long_df)
    assert "NestedLoop" not in physical_plan(long_df)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return an eight-partition history in which a third of the rows share one id and date."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS id",
        "DATE '2020-01-01' + IF(id % 3 = 0, 7, int(id % 41)) AS t",
        "xxhash64(id) AS v",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def one_row_per_id(history_df: DataFrame) -> DataFrame:
    return history_df.sparkSession.range(997).selectExpr(
        "id", "DATE '2020-01-01' AS t", "id AS w"
    )


NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SINGLE_DAY_OPERATIONS = {
    "lookup": lambda df: asof(df, day(7)),
    "snapshot": lambda df: snapshot([one_row_per_id(df), df], day(7)),
    "mirrored lookup": lambda df: asof(df, day(7), mirror=True),
    "mirrored snapshot": lambda df: snapshot(
        [one_row_per_id(df), df], day(7), mirror=True
    ),
    "outer": lambda df: snapshot_outer([df, one_row_per_id(df)], day(7)),
}


@pytest.mark.parametrize("use", SINGLE_DAY_OPERATIONS)
def test_hot_key_duplicates_are_distributed_without_aqe_splitting(spark, skewed, use):
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            largest_task_share(
                SINGLE_DAY_OPERATIONS[use](skewed.withColumn("v", lit(1)))
            )
            < 0.25
        )


def test_bucketed_snapshot_shuffles_only_hot_keys(spark, skewed, tmp_path):
    tables = {"bucketed_v": skewed, "bucketed_w": one_row_per_id(skewed)}
    publish_bucketed(tables, 4, str(tmp_path))
    assert (
        count("Exchange", snapshot([spark.table(name) for name in tables], day(7))) == 0
    )
    with session_settings(spark, NO_COALESCE_CONF):
        df = bucketed_snapshot(spark, list(tables), day(7))
        assert largest_task_share(df) < 0.3
    assert as_multiset(df) == as_multiset(
        snapshot(list(tables.values()), day(7), keep_dates=True)
    )


def as_put_changes(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "v AS change_id", "t AS recorded_at", "'v' AS attr", "'put' AS op"
    )


SKEWED_OPERATIONS = {
    "series": lambda df: snapshot_series(
        [df], Calendar(df.sparkSession, [day(20), day(50)])
    ),
    "mirrored series": lambda df: snapshot_series(
        [df], Calendar(df.sparkSession, [day(20)]), mirror=True
    ),
    "intervals": validity_intervals,
    "timeline": lambda df: timeline([df]),
    "retention": lambda df: with_retention_tier(df, day(50)),
    "requests": lambda df: asof_join(
        df.selectExpr("id", "t AS as_of").distinct(), [df]
    ),
    "changes": lambda df: apply_changes(df, as_put_changes(df)),
    "changes elsewhere": lambda df: apply_changes(
        df, as_put_changes(df.where("id > 900"))
    ),
}


@pytest.mark.parametrize("use", SKEWED_OPERATIONS)
def test_skew_handling_balances_partitions_without_changing_result(
    spark, skewed, use, monkeypatch
):
    duplicates_df = skewed.withColumn("v", lit(1))
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = SKEWED_OPERATIONS[use](duplicates_df)
        assert largest_task_share(result_df) < 0.25
    monkeypatch.setattr(Crowds, "of", lambda histories: Crowds())
    assert as_multiset(result_df) == as_multiset(SKEWED_OPERATIONS[use](duplicates_df))


@pytest.mark.parametrize("use", SKEWED_OPERATIONS)
def test_aqe_splits_hot_key_missed_by_sampling(spark, skewed, use, monkeypatch):
    monkeypatch.setattr(Crowds, "of", lambda histories: Crowds())
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, low_threshold_conf):
        result_df = SKEWED_OPERATIONS[use](skewed)
        result_df.collect()
        assert "skew=true" in physical_plan(result_df)


def test_overlaps_distribute_hot_value_pairs_across_tasks(spark):
    same_value_df = spark.range(300).selectExpr(
        "id", "DATE '2020-01-01' AS t", "'same' AS v"
    )
    pairs_df = overlaps(same_value_df, day(0), day(9), tile_size=30)
    assert re.search(
        r"hashpartitioning\(value#\d+, day#\d+, row#\d+L, col#\d+L, 8\)",
        physical_plan(pairs_df),
    )
    assert pairs_df.count() == 300 * 299 // 2
