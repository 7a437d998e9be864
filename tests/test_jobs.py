"""Tests that batch jobs are idempotent and safe to restart after an interruption."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from backthen import StoredTable
from backthen.jobs.erasure import erase_entities, find_expired_entities
from backthen.jobs.ingest import split_into_histories, load_dump
from backthen.jobs.snapshots import (
    roll_forward,
    read_state_snapshot,
)
from backthen.jobs.upkeep import archive, compact_stored_history, merge_changes
from backthen.register.maintenance import DUMPED_TABLES
from backthen.stores.location import Location
from tests import brute_force
from tests.support import Stop, as_multiset, day, stopping_at


def parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_roll_forward_requires_only_state_and_newer_versions(spark, history, tmp_path):
    rng = random.Random(3)
    x = brute_force.random_rows(rng)
    y = brute_force.random_rows(rng, n=60)

    def get_histories_after(d):
        return [
            history([r for r in rows if (r[1] or 0) > d], n)
            for n, rows in zip("xy", (x, y))
        ]

    roll_forward(StoredTable(spark, str(tmp_path)), get_histories_after(-1), day(2))
    state = StoredTable(spark, str(tmp_path))
    for _ in range(2):
        roll_forward(state, get_histories_after(2), day(7))
    assert state.revision() == 1
    snapshot_df = read_state_snapshot(state).select("id", "x", "y")
    assert as_multiset(snapshot_df) == as_multiset(brute_force.snapshot([x, y], 7))
    with pytest.raises(ValueError, match="can't go back"):
        roll_forward(state, get_histories_after(2), day(6))


def test_merge_changes_is_idempotent(spark, history, feed, tmp_path):
    unchanged_rows = [(1, 0, "tie"), (1, 0, "tie"), (None, 1, "no id")]
    df = history([*unchanged_rows, (1, 1, "a"), (1, 1, "b"), (2, 1, "c")])
    history_table = StoredTable.create(df, f"{tmp_path}/history")
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine")
    changes_df = feed(
        *[(2, "put", 1, 1, None), (1, "put", 1, 1, "older"), (4, "del", 2, 1, None)],
        *[(3, "put", 2, 1, "older"), (5, "PUT", 1, 0, "x"), (5, "PUT", 1, 0, "x")],
        (6, "del", None, 1, None),
    )
    for _ in range(2):
        merge_changes([history_table], changes_df, quarantine)
        assert as_multiset(history_table.read()) == as_multiset(
            history([*unchanged_rows, (1, 1, None)])
        )
        rejected_df = quarantine.read().select("change_id", "fault")
        assert as_multiset(rejected_df) == as_multiset([(5, "bad_op"), (6, "no_id")])


def test_compaction_retry_does_not_lose_or_duplicate_quarantined_rows(
    spark, history, tmp_path
):
    df = history([(1, 0, "a"), (1, 1, "a"), (1, None, "b")])
    history_table = StoredTable.create(df, f"{tmp_path}/history")
    with stopping_at(Location, "move_to"), pytest.raises(Stop):
        compact_stored_history(history_table, f"{tmp_path}/quarantine")
    assert history_table.read().count() == 3
    for _ in range(2):
        compact_stored_history(history_table, f"{tmp_path}/quarantine")
    assert as_multiset(history_table.read()) == as_multiset([(1, day(0), "a")])
    assert as_multiset(spark.read.parquet(f"{tmp_path}/quarantine")) == as_multiset(
        [(1, None, "b", 0)]
    )


def test_rearchiving_preserves_rows_and_removes_stale_partitions(history, tmp_path):
    df = history([(1, 0, "old"), (1, 1, "new"), (None, 1, "lost")])
    df = archive(df, day(1), str(tmp_path)).drop("tier")
    partition_dirs = {path.name for path in tmp_path.glob("tier=*")}
    assert partition_dirs == {"tier=archive", "tier=live", "tier=unusable"}
    tiers_df = archive(df, day(0), str(tmp_path)).select("v", "tier")
    assert as_multiset(tiers_df) == as_multiset(
        [("old", "live"), ("new", "live"), ("lost", "unusable")]
    )


def test_restarted_erasure_removes_same_entities_from_all_tables(
    spark, history, tmp_path
):
    statuses = [
        (1, 0, "left"),
        (2, 0, "left"),
        (2, 0, None),
        (3, 0, "left"),
        (3, 9, "left"),
    ]
    notes = [(1, None, "x"), (1, 0, "y"), (2, 0, "z"), (None, 0, "z")]
    StoredTable.create(history(statuses), f"{tmp_path}/statuses")
    StoredTable.create(history(notes).toDF("key", "t", "v"), f"{tmp_path}/notes")

    def open_tables():
        return {
            name: StoredTable(spark, f"{tmp_path}/{name}")
            for name in ("statuses", "notes")
        }

    def run_erasure():
        expired_df = find_expired_entities(
            open_tables()["statuses"].read(), ["left"], day(5)
        )
        return erase_entities(
            open_tables(), expired_df, StoredTable(spark, f"{tmp_path}/journal")
        )

    with stopping_at(Location, "move_to", call=3), pytest.raises(Stop):
        run_erasure()
    assert [table.read().count() for table in open_tables().values()] == [4, 4]
    assert as_multiset(run_erasure()) == as_multiset(
        [("statuses", 5, 4, 1), ("notes", 4, 2, 1)]
    )
    file_mtimes = parquet_mtimes(tmp_path)
    assert not any(
        1 in pq.ParquetFile(file).read()[0].to_pylist() for file in file_mtimes
    )
    assert as_multiset(run_erasure()) == as_multiset(
        [("statuses", 4, 4, 0), ("notes", 2, 2, 0)]
    )
    assert parquet_mtimes(tmp_path) == file_mtimes


def test_erasure_reports_unmanaged_directories_on_every_run(
    spark, history, table, tmp_path, caplog
):
    StoredTable.create(history([(1, 0, "a")]), f"{tmp_path}/original")
    (copied_dir,) = (
        shutil.copytree(tmp_path / "original", tmp_path / "notes") / "data"
    ).iterdir()
    for _ in range(2):
        notes, journal = (
            StoredTable(spark, f"{tmp_path}/{name}") for name in ("notes", "journal")
        )
        erase_entities({"notes": notes}, table("id bigint", [(1,)]), journal)
        assert notes.read().isEmpty() and journal.facts()["to_remove"] == [
            str(copied_dir)
        ]
    assert caplog.text.count(f"Remove {copied_dir}") == 2


def test_load_dump_is_idempotent_and_preserves_other_dumps(spark, table, tmp_path):
    # The malformed line is synthetic test data.
    lines = [(1, "stud_fam", "1\t2020-01-01\tAsh"), (2, "stud_fam", "damaged")]
    dump_df = table("line_id int, source_table string, raw_line string", lines)
    for name in ("north", "north", "../south"):
        result = load_dump(dump_df, DUMPED_TABLES, str(tmp_path), name)
    assert as_multiset(result.quarantine) == as_multiset(
        [(2, "stud_fam", "damaged", "bad_fields")]
    )
    surnames_df = spark.read.parquet(f"{tmp_path}/stud_fam").select("fam", "dump")
    assert as_multiset(surnames_df) == as_multiset(
        [("Ash", "north"), ("Ash", "../south")]
    )


def test_splits_wide_table_into_typed_change_histories(table, tmp_path):
    wide_rows = [(1, day(0), "a", 5), (1, day(1), "a", 6), (1, None, "b", 7)]
    result = split_into_histories(
        table("id int, t date, x string, y int", wide_rows), str(tmp_path)
    )
    assert as_multiset(result.tables["x"]) == as_multiset([(1, day(0), "a")])
    assert as_multiset(result.tables["y"]) == as_multiset(
        [(1, day(0), 5), (1, day(1), 6)]
    )
    assert as_multiset(result.quarantine) == as_multiset([(1, None, "b", 7)])
