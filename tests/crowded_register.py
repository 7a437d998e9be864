"""A small synthetic student register with frequent edge cases.

Ids, values and dates are sampled from small pools to produce many ties, duplicates, nulls, cycles
and rows on or next to the jobs' boundary dates. The malformed dump lines are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import arrow_table

KEY_DAYS = [
    date.fromisoformat(text)
    for text in """2015-01-01 2019-06-16 2019-09-01 2019-12-31 2020-06-15 2020-08-31 2021-06-15
        2022-01-01 2022-06-15 2023-06-15 2024-12-31 2025-01-31""".split()
]
NEAR_DAYS = [day + timedelta(days=offset) for day in KEY_DAYS for offset in (-1, 0, 1)]
DAYS = [*NEAR_DAYS, date(2019, 12, 18), date(1900, 1, 1), date(2099, 12, 31), None]
STUDENTS = [*range(-1, 58), 2**63 - 1, None]
UNITS = [*range(14), None]
SURNAMES = [
    "Ash",
    "ash",
    " Ash ",
    "",
    " ",
    "NULL",
    "\\N",
    'a,"b"\r\n\\',
    "Ёж",
    "￿",
    "😀",
    None,
]
HEIGHTS = [49, 50, 179, 180, 250, 251, 0, -1, 2**31 - 1, None]
STATUSES = ["enrolled"] * 3 + [
    "probation",
    "leave",
    "withdrawn",
    "graduated",
    "Enrolled ",
    None,
]
TERMS = [
    None,
    {"kind": None, "n_months": 1, "conditions": []},
    {"conditions": ["b", None, "a"]},
]
INSTANTS = [
    timestamp + timedelta(microseconds=offset)
    for timestamp in (datetime(2020, 6, 15, 12), datetime(2025, 2, 15))
    for offset in (-1, 0, 1)
]
DUMP_FIELDS = (
    ["7", "007", "9" * 18, "\\N"] * 4 + ["9" * 19, "", "-1", " 7", "7\n", "٧"],
    ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31", "\\N"] * 3
    + ["2021-02-29", "0000-01-01", "2020-6-5", "2020-06-15\n", "2020-13-01", ""],
    ["170", "-0", "\\N", "", "999999999", "1000000000", "+1", "1.5", "17\n", "x\ty"],
)

SCHEMAS = {
    "stud_fam": "id_stud bigint, dat date, fam string",
    "stud_rost": "id_stud bigint, dat date, rost int",
    "stud_status": "student_no bigint, since date, status string, note string",
    "stud_group": "id_stud bigint, dat date, id_unit bigint",
    "unit_parent": "id_unit bigint, dat date, id_parent bigint",
    "stud_alias": "id_stud bigint, dat date, id_main bigint",
    "stud_grant": """grant_id bigint, amount decimal(10,2),
        terms struct<kind:string, n_months:int, conditions:array<string>>,
        booked_at timestamp_ntz, holder_id bigint, acad_year int""",
    "stud_changes": """change_id bigint, recorded_at timestamp_ntz, attr string, op string,
        id_stud bigint, dat date, fam string, rost int""",
    "asof_requests": "request_id bigint, id_stud bigint, as_of date, asked_fam string",
    "stud_roster": "id_stud bigint, taken_on date, fam string, rost int, status string",
    "dump_lines": "line_id bigint, source_table string, raw_line string",
    "report_dates": "as_of date, occasion string",
}


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    days_by_id = {
        student: rng.sample(DAYS, rng.choice([2, 5, 12])) for student in STUDENTS
    }

    def sample_key(ids: list = STUDENTS) -> tuple:
        entity_id = choice(ids)
        return entity_id, choice(days_by_id[entity_id])

    def sample_rows(n: int, *pools: list, ids: list = STUDENTS) -> list[tuple]:
        # Limit each entity to a few values so that many versions are no-op updates.
        pools_by_id = {
            entity_id: [rng.sample(pool, 3) for pool in pools] for entity_id in ids
        }
        rows = [
            (e, t, *map(choice, pools_by_id[e]))
            for e, t in (sample_key(ids) for _ in range(n))
        ]
        return rows + rng.sample(rows, n // 5)

    attrs = ["fam", "rost"] * 4 + ["FAM", None]
    ops = ["put"] * 5 + ["del"] * 3 + ["PUT", None]
    changes = [
        (
            n,
            choice(INSTANTS),
            choice(attrs),
            choice(ops),
            *sample_key(),
            choice(SURNAMES),
            choice(HEIGHTS),
        )
        for n in range(400)
    ]
    amounts = [Decimal("1.50"), Decimal("-2.00"), None]
    years = [2019, 2020, 2021, None]
    lines = ["\t".join(map(choice, DUMP_FIELDS)) for _ in range(300)] + [
        None,
        "",
        "\t\t",
        "7",
    ] * 3
    source_tables = ["stud_fam", "stud_rost"] * 5 + ["stud_fam ", None]
    return {
        "stud_fam": sample_rows(300, SURNAMES),
        "stud_rost": sample_rows(500, HEIGHTS),
        "stud_status": sample_rows(250, STATUSES, SURNAMES),
        "stud_group": sample_rows(200, UNITS),
        "unit_parent": sample_rows(40, UNITS, ids=UNITS[2:]),
        "stud_alias": sample_rows(60, STUDENTS),
        "stud_grant": [
            (n, *map(choice, (amounts, TERMS, INSTANTS, STUDENTS, years)))
            for n in range(200)
        ],
        "stud_changes": changes + rng.sample(changes, 100),
        "asof_requests": [
            (n, choice(STUDENTS), choice(DAYS), choice(SURNAMES)) for n in range(400)
        ],
        "stud_roster": sample_rows(400, SURNAMES, HEIGHTS, STATUSES),
        "dump_lines": [
            (n, choice(source_tables), line) for n, line in enumerate(lines)
        ],
        "report_dates": [
            (d, None) for d in (*KEY_DAYS, *KEY_DAYS[:2], date(1899, 12, 30), None)
        ],
    }


def write_register(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all register tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        table = arrow_table(rows_by_table.get(name, []), StructType.fromDDL(schema_ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
