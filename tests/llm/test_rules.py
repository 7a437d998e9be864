"""Tests for the rule ledger's text quality metrics, filtering policies and ablations."""

import random
from collections import Counter
from functools import reduce
from itertools import pairwise
from operator import and_, or_

import pytest
from pyspark.sql.functions import lit

from backthen.llm import queries, rules
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_TEXTS,
    as_documents,
    junk,
    prose,
    split_words,
    write_tables,
)
from tests.support import as_multiset


def reference_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(60, 300)) for _ in range(20)]
    texts += [junk(rng, 100) for _ in range(10)] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices("ab# \n", k=rng.randrange(120))) for _ in range(200)]
    texts += ["a b c d e"] * 2 + [
        "a b c",
        "d e a b c d e",
        "x\r\nx\nx\n \n \n",
        prose(rng, 20),
    ]
    return [*enumerate(texts), (len(texts), prose(rng, 1000) * 500)]


@pytest.fixture(scope="module")
def ledger(table, rows, tmp_path_factory):
    docs_df = table(DOCS, rows).withColumns({"failures": lit("x"), "measured": lit(1)})
    return rules.write_ledger(docs_df, str(tmp_path_factory.mktemp("ledger")))


def test_metrics_match_reference(ledger, rows):
    actual = {row.doc_id: row for row in ledger.collect()}
    for doc_id, text in rows:
        expected = reference_metrics(text)
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_default_policy_keeps_prose_and_rejects_junk_and_edge_cases(ledger):
    kept_by_id = dict(rules.apply_policy(ledger).select("doc_id", "kept").collect())
    assert [kept_by_id[n] for n in range(36)] == [True] * 20 + [False] * 16


def test_policies_evaluate_same_failure_masks_differently(table):
    failed_rules = [
        [],
        ["brief"],
        ["no_sentence"],
        ["no_sentence", "bullet_lines"],
        ["too_short"],
    ]
    failures_df = table(
        "failures long", [(rules.rule_mask(names),) for names in failed_rules]
    )
    results = [
        rules.apply_policy(failures_df, policy).collect() for policy in rules.POLICIES
    ]
    kept_flags = [[row.kept for row in policy_rows] for policy_rows in results]
    assert kept_flags == [[1, 1, 1, 1, 0], [1, 1, 1, 0, 0], [1, 0, 0, 0, 0]]


def test_ablations_match_disabling_each_rule(ledger):
    failure_masks = [row.failures for row in ledger.collect()]

    def count_kept(policy, disabled_mask=0):
        active_masks = [failures & ~disabled_mask for failures in failure_masks]
        return sum(
            not mask & policy.fatal
            and (mask & policy.warning).bit_count() <= policy.tolerated
            for mask in active_masks
        )

    expected = []
    for policy in rules.POLICIES:
        for rule in rules.RULES:
            bit = rules.rule_mask([rule.name])
            failed = [failures for failures in failure_masks if failures & bit]
            counts = (
                count_kept(policy),
                len(failed),
                count_kept(policy, bit) - count_kept(policy),
            )
            masks = (
                (reduce(or_, failed), reduce(and_, failed)) if failed else (None, None)
            )
            expected.append((policy.version, rule.name, *counts, *masks))
    assert as_multiset(rules.compute_ablations(ledger)) == as_multiset(expected)


def test_filter_preserves_duplicate_rows_and_conflicting_columns(table):
    valid_row = (None, prose(random.Random(2), 80), "mine")
    docs_df = table(f"{DOCS}, failures string", [valid_row, valid_row, (1, None, None)])
    assert as_multiset(rules.filter_by_policy(docs_df)) == as_multiset(
        [valid_row, valid_row]
    )


def test_base_rules_at_threshold_boundaries(spark, tmp_path):
    def make_text(n_unique_words: int) -> str:
        return "a b c d e a b c d e " + " ".join(
            f"word{n}." for n in range(n_unique_words)
        )

    rows = [
        (0, ""),
        (1, "It has one word less than it would need."),
        (2, make_text(39)),
    ]
    rows += [(3, make_text(40)), (None, "It has just as many words as it would need.")]
    result_df = queries.rule_verdicts(
        spark, write_tables(tmp_path, documents=as_documents(rows))
    )
    assert as_multiset(
        result_df.select("doc_id", "base_failed", "kept")
    ) == as_multiset(
        [(n, True, False) for n in (0, 1, 2)] + [(n, False, True) for n in (3, None)]
    )
