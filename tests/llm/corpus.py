"""Synthetic text and tables for testing the corpus operators."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import arrow_table

DOCS = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\u00a0break\u2003here",
    "😀 \x00 É\u0301\u0085x",
]

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouéü"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words arranged in sentences and lines."""
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        starts_sentence = not parts or "." in parts[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).rstrip(", .\n") + "."


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text with all caps, excessive symbols or repeated words."""
    words = split_words(prose(rng, n_words))
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word + rng.choice("#$%&") * 3 for word in words),
            " ".join(word for word in words[:4] for _ in range(n_words // 4)),
        ]
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all four tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        table = arrow_table(rows_by_table.get(name, []), StructType.fromDDL(schema_ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def as_documents(rows: list[tuple]) -> list[tuple]:
    """Expand `(doc_id, text)` pairs into `documents` rows, with some nulls in the other columns."""
    return [
        (
            doc_id,
            text,
            None,
            f"s{n % 7}" if n % 11 else None,
            len(text) if text else None,
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
