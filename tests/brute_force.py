"""Pure Python reference implementation of history lookups, plus test data generators.

Rows are `(id, day number, value)`.
"""

import random
from itertools import product

from hypothesis import strategies as st

IDS = [*range(25), None]
DAYS = [*range(12), None]


def random_rows(
    rng: random.Random, values=("a", "b", "c", None), n: int = 160
) -> list[tuple]:
    """Generate rows with low-cardinality ids and days so ties, duplicates and nulls are common."""
    return [(rng.choice(IDS), rng.choice(DAYS), rng.choice(values)) for _ in range(n)]


def histories(values=("a", "b", "c", None)) -> st.SearchStrategy[list[tuple]]:
    return st.builds(random_rows, st.randoms(use_true_random=True), st.just(values))


def current(rows: list[tuple], entity_id, as_of, mirror: bool = False) -> list[tuple]:
    entity_rows = [
        row
        for row in rows
        if None not in (row[0], row[1], as_of) and row[0] == entity_id
    ]
    latest_day = max((t for _, t, _ in entity_rows if t <= as_of), default=None)
    if latest_day is None:
        return []
    return [
        row
        for row in entity_rows
        if row[1] == latest_day or (mirror and row[1] == 2 * as_of - latest_day)
    ]


def values(rows: list[tuple], entity_id, as_of, mirror: bool = False) -> list:
    return [value for _, _, value in current(rows, entity_id, as_of, mirror)]


def snapshot(tables: list[list[tuple]], as_of, mirror: bool = False) -> list[tuple]:
    return [
        (entity_id, *combination)
        for entity_id in IDS
        for combination in product(
            *(values(rows, entity_id, as_of, mirror) for rows in tables)
        )
    ]
