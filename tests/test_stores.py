"""Tests for stored tables, stored snapshots and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import upper

from backthen import StoredTable
from backthen.operators import skew
from backthen.stores import scratch
from backthen.stores.catalog import publish
from backthen.stores.location import Location
from tests.support import Stop, as_multiset, stopping_at


@pytest.fixture(scope="module")
def pairs(table):
    return lambda *rows: table("id int, v string", rows)


@pytest.mark.parametrize("max_patches", [1, 2, 16])
def test_upserts_replace_or_delete_all_rows_per_key_in_order(
    spark, table, pairs, tmp_path, max_patches
):
    stored_table = StoredTable(spark, str(tmp_path), max_patches)
    stored_table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    initial_df = stored_table.read()
    stored_table.upsert(table("id int", [(1,), (1,), (2,)]), pairs((1, "f"), (1, "f")))
    stored_table.upsert(table("id int", [(2,), (4,)]), pairs((2, "g"), (4, "h")))
    stored_table.upsert(table("id int", [(4,)]), pairs())
    assert as_multiset(stored_table.read()) == as_multiset(
        [(1, "f"), (1, "f"), (2, "g"), (3, "d"), (None, "e")]
    )
    assert initial_df.count() == 5
    is_compacted = set(initial_df.inputFiles()).isdisjoint(
        stored_table.read().inputFiles()
    )
    assert is_compacted == (max_patches < 3)


def test_upserts_support_different_key_columns(table, pairs, tmp_path):
    stored_table = StoredTable.create(pairs((1, "a"), (2, "b")), str(tmp_path))
    stored_table.upsert(table("id int", [(1,)]), pairs((1, "c")))
    stored_table.upsert(table("v string", [("b",)]), pairs((3, "b")))
    assert as_multiset(stored_table.read()) == as_multiset([(1, "c"), (3, "b")])


def test_upsert_enforces_table_schema(table, pairs, tmp_path):
    stored_table = StoredTable.create(pairs((1, "a")), str(tmp_path))
    updates_df = table("v string, id bigint", [("b", 1)])
    stored_table.upsert(updates_df.select("id"), updates_df)
    assert (stored_table.read().dtypes, as_multiset(stored_table.read())) == (
        pairs().dtypes,
        as_multiset([(1, "b")]),
    )
    with pytest.raises(ValueError, match="has columns"):
        stored_table.upsert(
            updates_df.select("id"), updates_df.withColumnRenamed("v", "w")
        )


def test_failure_before_commit_leaves_data_and_metadata_unchanged(
    spark, pairs, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path))
    assert not stored_table.exists()
    stored_table.replace(pairs((1, "old")), step=1, owner="a")
    with stopping_at(Location, "move_to"), pytest.raises(Stop):
        stored_table.replace(pairs((1, "lost")), step=2)
    assert (as_multiset(stored_table.read()), stored_table.facts()["step"]) == (
        as_multiset([(1, "old")]),
        1,
    )
    stored_table.replace(stored_table.read().withColumn("v", upper("v")), step=3)
    assert (as_multiset(stored_table.read()), stored_table.facts()) == (
        as_multiset([(1, "OLD")]),
        {"step": 3, "owner": "a"},
    )


def test_stale_writer_fails_without_overwriting_concurrent_commit(
    spark, pairs, tmp_path, monkeypatch
):
    stale_writer = StoredTable.create(pairs((1, "old")), str(tmp_path))

    def write_after_concurrent_commit(commit, rows, original_write=stale_writer._write):
        StoredTable(spark, str(tmp_path)).replace(pairs((1, "fast")))
        return original_write(commit, rows)

    monkeypatch.setattr(stale_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        stale_writer.replace(pairs((1, "slow")))
    assert as_multiset(stale_writer.read()) == as_multiset([(1, "fast")])


def test_drop_superseded_only_deletes_directories_from_current_run(
    spark, pairs, tmp_path
):
    StoredTable.create(pairs((1, "earlier run")), f"{tmp_path}/original")
    path = shutil.copytree(tmp_path / "original", tmp_path / "found")
    (previous_run_dir,) = (path / "data").iterdir()
    StoredTable(spark, str(path)).replace(pairs((1, "superseded")))
    stored_table = StoredTable(spark, str(path))
    stored_table.replace(pairs((1, "current")))
    assert stored_table.drop_superseded() == [str(previous_run_dir)]
    on_disk_df = spark.read.parquet(f"{path}/data", recursiveFileLookup=True).select(
        "id", "v"
    )
    assert as_multiset(on_disk_df) == as_multiset([(1, "earlier run"), (1, "current")])


def test_small_upserts_and_lookups_only_touch_affected_partitions(
    spark, table, pairs, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), max_patches=3, partitions=8)
    stored_table.replace(
        spark.range(20_000).selectExpr("int(id)", "md5(string(id)) AS v")
    )
    expected, seen_files = dict(stored_table.read().collect()), set(
        tmp_path.rglob("*.parquet")
    )
    table_bytes = sum(file.stat().st_size for file in seen_files)
    for i in range(40):
        entity = i * i % 11
        expected[entity] = str(i)
        stored_table.upsert(
            table("id bigint", [(entity,)]), pairs((entity, expected[entity]))
        )
        new_files = set(tmp_path.rglob("*.parquet")) - seen_files
        assert sum(file.stat().st_size for file in new_files) < table_bytes / 6
        seen_files |= new_files
        assert (
            stored_table.drop_superseded() == []
            and len(list(tmp_path.glob("data/*"))) < 20
        )
    assert as_multiset(stored_table.read()) == as_multiset(expected.items())
    entity_df = StoredTable(spark, str(tmp_path)).read_ids(table("id bigint", [(4,)]))
    assert as_multiset(entity_df) == as_multiset([(4, expected[4])])
    assert len({Path(file).parent.name for file in entity_df.inputFiles()}) == 1


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_ids_matches_join_below_and_above_broadcast_threshold(
    pairs, monkeypatch, how
):
    df = pairs(*[(1, "a"), (2, "b")] * 5000, (3, "c"), (4, "d"), (None, "e"))
    ids_df = pairs((1, ""), (3, ""), (None, "")).select("id")
    expected = as_multiset(df.join(ids_df, "id", how))
    assert as_multiset(skew.filter_by_ids(df, ids_df, how)) == expected
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", 1)
    assert as_multiset(skew.filter_by_ids(df, ids_df, how)) == expected


def test_publish_overwrites_existing_table(spark, pairs, table):
    publish(pairs((1, "a")), "published")
    publish(table("other int", [(2,)]), "published")
    assert as_multiset(spark.table("published")) == as_multiset([(2,)])


def test_scratch_copies_use_shared_folder_and_can_be_cleared(spark, pairs):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    materialized_file = get_first_input_file(
        scratch.materialize(pairs((1, "a")), "kept")
    )
    with scratch.temporary_copy(pairs((1, "a")), "brief") as temp_df:
        temp_file = get_first_input_file(temp_df)
    shared_dir = Path(urlparse(scratch.shared_folder(spark)).path)
    assert (
        materialized_file.is_relative_to(shared_dir)
        and materialized_file.exists()
        and not temp_file.exists()
    )
    scratch.clear_scratch(spark)
    assert shared_dir.exists() and not materialized_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
