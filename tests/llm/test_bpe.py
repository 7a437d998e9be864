"""Test that prefix-table BPE matches tiktoken exactly, including after appends and edits."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from backthen.llm.bpe import SPLIT_PATTERN, Tokenizer
from backthen.llm.bpe_vocabulary import Vocabulary, parse_ranks
from tests.llm.corpus import DOCS, EDGE_CASE_TEXTS, prose
from tests.support import as_multiset

RANK_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    *"'stlrev  \n\t12.,=é漢😀\u00a0\x1c",
    "'ll",
    " the",
    "ing",
    "aaaa",
    "<|endoftext|>",
]


def load_ranks(name: str) -> dict[bytes, int]:
    return parse_ranks((Path(os.environ["TOKENIZER_DIR"]) / name).read_text())


def reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def random_fragment_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.named(spark, RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    return reference_encoder(load_ranks(RANK_FILE))


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_incremental_encoding_matches_tiktoken_for_every_prefix(name):
    ranks, rng = load_ranks(name), random.Random(1)
    vocabulary = Vocabulary(ranks)
    encode_unsplit = reference_encoder(ranks, r"[\s\S]+")
    texts = [
        prose(rng, 40),
        "=" * 200,
        "a" * 50,
        *(random_fragment_text(rng, 30) for _ in range(200)),
    ]
    for text in texts:
        last_tokens = []
        for end in range(1, len(text) + 1):
            prefix = text[:end].encode()
            previous = list(last_tokens)
            vocabulary.extend(last_tokens, prefix)
            assert last_tokens[: len(previous)] == previous and len(last_tokens) == len(
                prefix
            )
            assert last_tokens[-1] == encode_unsplit(text[:end])[-1]
    assert vocabulary.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(encode_unsplit, texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"xyz": 257}
    actual = Vocabulary(ranks).encode(pa.array([b"xyz", b"xyzbc"])).to_pylist()
    assert actual == list(map(reference_encoder(ranks), ["xyz", "xyzbc"]))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_encoding_matches_tiktoken_and_round_trips(table, tokenizer, expected_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 3000,
        prose(rng, 500) * 400,
        *(random_fragment_text(rng, 60) for _ in range(500)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = (
        table(DOCS, rows).withColumns({"ids": lit("x"), "decoded": lit(1)}).coalesce(2)
    )
    assert as_multiset(tokenizer.decode(tokenizer.encode(docs))) == as_multiset(
        (n, text, expected_ids(text or ""), (text or "").encode()) for n, text in rows
    )


def test_invalid_token_id_lists_decode_to_null(table, tokenizer):
    id_lists = [[64], [], None, [64, None], [-1], [50256], [127]]
    decoded = tokenizer.decode(
        table("ids array<int>", zip(id_lists)).coalesce(1)
    ).collect()
    assert [row.decoded for row in decoded] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_edits_and_appends_match_full_reencoding(table, tokenizer, expected_ids):
    rng, edits = random.Random(3), []
    for _ in range(3000):
        text = random_fragment_text(rng, 16)
        start, end = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        edits.append(
            (text, expected_ids(text), start, end, random_fragment_text(rng, 3))
        )
    expected = [
        text[:start] + new + text[end:] + new for text, _, start, end, new in edits
    ]
    edits += [
        (None, None, None, None, None),
        ("a b", None, -5, 1, "x"),
        ("a", [64], 9, 2, "'s"),
    ]
    expected += ["", "x bx", "a's's"]

    docs = table(
        "text string, ids array<int>, a int, b int, new string", edits
    ).coalesce(1)
    edited = tokenizer.edit(docs, col("a"), col("b"), col("new"))
    result = tokenizer.append(edited, col("new")).select("text", "ids")
    assert as_multiset(result) == as_multiset(
        (text, expected_ids(text)) for text in expected
    )
