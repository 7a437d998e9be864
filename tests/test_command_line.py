"""Tests for CLI commands, config files and saved queries."""

import pytest
from backthen.cli import main
from backthen.plans.saved_query import run_query
from tests.support import as_multiset, day

ROLES = "[OrderColumn]\ndate = 1\nid = 0\nattribute = -1\n"


@pytest.fixture(scope="module")
def tables(history, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tables")
    history([(1, 0, "Ash"), (1, 10, "Elm")], "fam").write.parquet(
        f"{input_dir}/surnames"
    )
    history([(1, 0, 170), (2, 0, 160)], "rost", "int").write.parquet(
        f"{input_dir}/heights"
    )
    return input_dir


@pytest.fixture
def settings(tables, tmp_path):
    def write_config(
        names="surnames, heights", source=f"[Files]\nfolder = {tables}\n", roles=ROLES
    ):
        (tmp_path / "job.ini").write_text(
            f"{source}{roles}[TableName]\nname = {names}\n"
        )
        return str(tmp_path / "job.ini")

    return write_config


def test_snapshot_overwrites_previous_output(spark, settings, tmp_path):
    output_path = str(tmp_path / "rows")
    main(["snapshot", settings(), str(day(5)), output_path, "--mirror", "--no-id"])
    assert as_multiset(spark.read.parquet(output_path)) == as_multiset(
        [("Ash", 170), ("Elm", 170)]
    )
    main(
        [
            "snapshot",
            settings("gone, heights"),
            str(day(5)),
            output_path,
            "--on-missing",
            "skip",
        ]
    )
    assert as_multiset(spark.read.parquet(output_path)) == as_multiset(
        [(1, 170), (2, 160)]
    )


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"names": "surnames, gone"}, "'gone'"),
        ({"names": ","}, "at least one"),
        ({"names": "surnames, surnames"}, "clashes"),
        ({"roles": ROLES.replace("-1", "7")}, "position 7"),
    ],
)
def test_invalid_config_fails_before_modifying_output(
    settings, tmp_path, options, complaint
):
    existing_dir = tmp_path / "rows" / "earlier"
    existing_dir.mkdir(parents=True)
    with pytest.raises(SystemExit, match=complaint):
        main(["snapshot", settings(**options), str(day(5)), str(existing_dir.parent)])
    assert list(existing_dir.parent.iterdir()) == [existing_dir]


@pytest.mark.parametrize(
    "target, complaint",
    [("", "an input"), ("surnames", "an input"), ("heights", "earlier output")],
)
def test_snapshot_does_not_overwrite_source_tables(settings, tables, target, complaint):
    original_paths = set(tables.rglob("*"))
    with pytest.raises(SystemExit, match=complaint):
        main(["snapshot", settings("surnames"), str(day(5)), str(tables / target)])
    assert set(tables.rglob("*")) == original_paths


@pytest.mark.parametrize(
    "text", ["2021", "2021-01-01 junk", "2021-01-01 12:00", "2021-1-1"]
)
def test_saved_query_rejects_malformed_date(settings, tmp_path, text):
    main(["save-query", settings(), f"{tmp_path}/q.sql"])
    with pytest.raises(SystemExit, match="Invalid isoformat"):
        main(["run-query", f"{tmp_path}/q.sql", text, f"{tmp_path}/rows"])
    assert not (tmp_path / "rows").exists()


def test_fails_on_missing_arguments_missing_config_or_unwritable_output(
    settings, tmp_path
):
    with pytest.raises(SystemExit, match="2"):
        main(["snapshot", settings()])
    with pytest.raises(SystemExit, match="nowhere.ini"):
        main(
            [
                "snapshot",
                str(tmp_path / "nowhere.ini"),
                str(day(5)),
                str(tmp_path / "rows"),
            ]
        )
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        main(["snapshot", settings(), str(day(5)), f"{settings()}/rows"])


def test_saved_query_is_editable_and_runs_for_any_date(spark, settings, tmp_path):
    query_path = tmp_path / "snapshot.sql"
    output_path = str(tmp_path / "rows")
    main(["save-query", settings("heights"), str(query_path)])
    main(["save-query", settings(), str(query_path)])
    query_path.write_text("-- edited\n" + query_path.read_text())
    main(["run-query", str(query_path), str(day(10)), output_path])
    assert as_multiset(spark.read.parquet(output_path)) == as_multiset(
        [(1, "Elm", 170)]
    )
    assert as_multiset(run_query(spark, str(query_path), day(5))) == as_multiset(
        [(1, "Ash", 170)]
    )
    assert run_query(spark, str(query_path), None).isEmpty()


def test_scan_prints_one_line_per_table(settings, capsys):
    main(["scan", settings("heights, gone")])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|heights|1|true|id|t|rost|2|2|" in stdout and "|gone|2|false|" in stdout


def test_register_job_runs_by_name(spark, data_dir, tmp_path):
    main(["register", "min_distance", f"{data_dir}/sf0.001", str(tmp_path / "rows")])
    assert spark.read.parquet(str(tmp_path / "rows")).columns == ["id_stud", "min_dist"]


def test_published_table_retains_rows_after_command_exits(spark, data_dir, tmp_path):
    main(["register", "snapshot_one_row", f"{data_dir}/sf0.001", f"{tmp_path}/rows"])
    published = as_multiset(spark.table("student_snapshot"))
    assert published and published == as_multiset(
        spark.read.parquet(f"{tmp_path}/rows")
    )


@pytest.mark.parametrize(
    "job",
    ["snapshot_backfill_resume", "snapshot_roll_forward", "stream_validity_intervals"],
)
def test_rerun_resumes_from_existing_store(spark, data_dir, tmp_path, job):
    runs, store_dir = [], tmp_path / "store"
    for _ in range(2):
        main(
            [
                "register",
                job,
                f"{data_dir}/sf0.001",
                f"{tmp_path}/rows",
                "--store",
                str(store_dir),
            ]
        )
        runs.append(
            (
                as_multiset(spark.read.parquet(f"{tmp_path}/rows")),
                set(store_dir.rglob("*.parquet")),
            )
        )
    assert all(runs[0]) and runs[0] == runs[1]
