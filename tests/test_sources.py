"""Tests for reading histories from Parquet folders, the catalog, text files and dumps."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from backthen import Catalog, MissingTableError, ParquetFolder, Roles, read_histories
from backthen.register.maintenance import DUMPED_TABLES
from backthen.sources.dump import parse_dump
from backthen.sources.tables import scan_tables
from backthen.sources.text_files import read_csv, read_json, write_csv, write_json
from tests.support import as_multiset, day

# Synthetic values that often fail to round-trip through text formats.
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#",
        "\t",
        " a ",
    ],
    *[
        "\n",
        "\r",
        "\r\n",
        "a\r",
        "a\n\nb",
        "\x00",
        "\ufeff",
        "e\u0301",
        "😀",
        "x" * 50_000,
    ],
]


@pytest.fixture(scope="module")
def folder(history, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    history([(1, 0, "x")], "a").write.parquet(f"{path}/first.parquet")
    history([(1, 0, "y")], "b").write.parquet(f"{path}/second")
    # Simulate a corrupt file.
    (path / "broken.parquet").write_text("not a Parquet file")
    return ParquetFolder(str(path))


@pytest.mark.parametrize(
    "names", ["gone,first,second", " first,, gone ,second,", "first,second,gone"]
)
def test_skips_only_missing_table(spark, folder, names, caplog):
    histories = read_histories(spark, folder, names, on_missing="skip")
    assert [h.columns[2] for h in histories] == ["a", "b"]
    assert "'gone'" in caplog.text
    with pytest.raises(MissingTableError, match="gone"):
        read_histories(spark, folder, names)


def test_corrupt_table_is_not_treated_as_missing(spark, folder):
    with pytest.raises(Exception, match="FOOTER"):
        read_histories(spark, folder, "first, broken", on_missing="skip")
    with pytest.raises(Exception, match="FOOTER"):
        scan_tables(spark, folder, "first, broken")


def test_scan_preserves_schema_when_all_tables_are_missing(spark, folder):
    report_df = scan_tables(spark, folder, "gone")
    assert report_df.dtypes == scan_tables(spark, folder, "first").dtypes
    assert as_multiset(report_df) == as_multiset([("gone", 1, False, *[None] * 7)])


def test_reads_histories_from_catalog(spark, table):
    table("v string, since date, key int", [("x", day(0), 1)]).createOrReplaceTempView(
        "listed"
    )
    (history_df,) = read_histories(
        spark, Catalog(), "unlisted, listed", Roles(2, 1, 0), "skip"
    )
    assert as_multiset(history_df) == as_multiset([(1, day(0), "x")])


@pytest.mark.parametrize(
    "write, read", [(write_csv, read_csv), (write_json, read_json)]
)
@given(texts=st.lists(st.text() | st.text('a ,"\\\r\n'), min_size=100, max_size=200))
def test_text_formats_round_trip_losslessly(spark, table, tmp_path, write, read, texts):
    rows = [(n, day(n), text) for n, text in enumerate(EDGE_CASE_STRINGS + texts)]
    rows += [
        (None, None, None),
        (-(2**63), date.min, "a"),
        (1, date(1582, 10, 10), "b"),
    ]
    source_df = table("id bigint, t date, v string", rows)
    write(source_df, str(tmp_path))
    assert as_multiset(read(spark, str(tmp_path), source_df.schema)) == as_multiset(
        rows
    )


# The malformed records are synthetic.
@pytest.mark.parametrize(
    "read, text",
    [
        (read_csv, "id,t,v\n1,2020-01-01,tall\n"),
        (read_csv, "id,t,v\n1,2020-02-30,1\n"),
        (read_csv, "id,t,v\n1,2020-01-01\n"),
        (read_csv, "id,t,v\n1,2020-01-01,1,2\n"),
        (read_csv, "v,t,id\n1,2020-01-01,1\n"),
        (read_json, '{"id": 1, "t": "2020-01-01", "v": "tall"}\n'),
        (read_json, '{"id": 1, "t": "2020-01-01", "height": 1}\n'),
        (read_json, '{"id": 1, "t": "2020-01-01"\n'),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, read, text):
    (tmp_path / "part").write_text(text)
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|header does not conform|undeclared"
    ):
        read(spark, str(tmp_path), "id bigint, t date, v int")


def test_parse_dump_assigns_first_matching_status_to_each_line(table):
    # The malformed lines are synthetic.
    expected_by_line = {
        ("stud_rost", "007\t2020-02-29\t-5"): ("ok", 7, date(2020, 2, 29), None, -5),
        ("stud_fam", "\\N\t\\N\t"): ("ok", None, None, "", None),
        (None, "x"): ("bad_table", *[None] * 4),
        ("stud_fam", None): ("bad_fields", *[None] * 4),
        ("stud_fam", "1\t2020-01-01\ta\t"): ("bad_fields", *[None] * 4),
        ("stud_rost", "1\n\tx\tx"): ("bad_id", *[None] * 4),
        ("stud_rost", "1\t2021-02-29\tx"): ("bad_date", *[None] * 4),
        ("stud_rost", "1\t2020-01-01\t"): ("bad_value", *[None] * 4),
    }
    parsed_df = parse_dump(
        table("source_table string, raw_line string", expected_by_line), DUMPED_TABLES
    )
    assert {row[:2]: row[2:] for row in parsed_df.collect()} == expected_by_line
