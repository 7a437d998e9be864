"""Tests for the language model against a reference implementation of Katz backoff."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import lit

from backthen.llm import queries
from backthen.llm.katz import KatzModel, fit_katz
from backthen.llm.katz_scoring import score_documents
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_TEXTS,
    as_documents,
    split_words,
    write_tables,
)


def reference_tokenize(text: str | None) -> list[str]:
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        " end",
    ]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][word] += 1
        self.frequencies = Counter(
            (len(context), count)
            for context, counts in self.following.items()
            for count in counts.values()
        )
        self.probability = cache(self._probability)

    def events(self, text: str | None) -> list[tuple]:
        tokens = [" start", *reference_tokenize(text)]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def scores(self, text: str | None) -> tuple:
        events = self.events(text)
        return (
            len(events),
            sum(word in self.following[()] for _, word in events),
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )

    def _discounted(self, context_length: int, count: int) -> float:
        n = [self.frequencies[context_length, c] for c in range(7)]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return count
        correction = 6 * n[6] / n[1]
        discount = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * discount if 0 < discount < 1 else count

    def _probability(self, context: tuple, word: str) -> float:
        counts = self.following.get(context, Counter())
        if not context:
            return (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        discounted = {
            token: self._discounted(len(context), count)
            for token, count in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        if word in discounted:
            return discounted[word] / total
        normalizer = 1 - sum(
            self.probability(context[1:], token) for token in discounted
        )
        return (
            (1 - sum(discounted.values()) / total)
            / normalizer
            * self.probability(context[1:], word)
        )


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text in which each word depends on the previous one."""
    states = [0]
    for _ in range(n_words):
        states.append((states[-1] * 7 + int(rng.paretovariate(0.9))) % 60)
    return " ".join(f"{rng.choice('wW')}É{state}" for state in states[1:])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return (
        [generate_markov_text(rng, rng.randrange(40)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + ["p q r"] * 9
    )


@pytest.fixture(scope="module")
def model(spark, table, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("katz"))
    fit_katz(
        table("text string", zip(texts)).withColumn("id", lit("mine")), path, order=4
    )
    return KatzModel.load(spark, path)


def test_saved_model_scores_match_reference_on_unseen_texts(table, texts, model):
    rng = random.Random(2)
    reference = ReferenceKatzModel(texts, 4)
    unseen = [generate_markov_text(rng, 30) for _ in range(30)] + [
        "p q p new r",
        generate_markov_text(rng, 50_000),
    ]
    rows = list(enumerate(unseen + texts[-30:]))
    actual = sorted(score_documents(model, table(DOCS, rows)).collect())
    assert [tuple(r) for r in actual] == [
        pytest.approx((n, *reference.scores(t))) for n, t in rows
    ]
    assert any(discount < 1 for by_count in model.discounts for discount in by_count)
    assert sum(r.score for r in actual[:30]) > 0.8 * sum(
        r.base_score for r in actual[:30]
    )


def test_probabilities_sum_to_one_for_every_context(spark, model):
    vocab = {row.id: row["count"] for row in model.vocabulary(spark).collect()} | {
        -1: 0
    }
    counts = {
        tuple(filter(None, row[:4])): row["count"]
        for row in model.ngrams(spark).collect()
    }
    contexts = {
        tuple(filter(None, row[:4])): row for row in model.contexts(spark).collect()
    }

    def probability(word_id: int, context: tuple) -> float:
        if not context:
            return (vocab[word_id] + 0.5) / model.smoothed_tokens
        if count := counts.get((word_id, *context)):
            discount = model.discounts[len(context) - 1][min(count, 6)]
            return discount * count / contexts[context].total
        return contexts[context].backoff * probability(word_id, context[:-1])

    assert min(row.backoff for row in contexts.values()) > 0
    for context in contexts:
        assert sum(probability(word_id, context) for word_id in vocab) == pytest.approx(
            1, abs=1e-12
        )


def test_held_out_fold_is_scored_but_excluded_from_training(spark, tmp_path, texts):
    rows = [*enumerate(texts), (3, texts[3]), (None, "without an id")]
    held_out = {
        n for n, _ in rows if n is not None and zlib.crc32(str(n).encode()) % 5 == 1
    }
    reference = ReferenceKatzModel(
        [t for n, t in rows if n not in held_out], queries.LANGUAGE_MODEL_ORDER
    )
    input_dir = write_tables(tmp_path, documents=as_documents(rows))
    actual = queries.language_model_scores(spark, input_dir).collect()
    text_by_id = dict(rows)
    assert Counter(row.doc_id for row in actual) == Counter(n for n, _ in rows)
    for row in actual:
        assert row.held_out == (row.doc_id in held_out)
        assert row.train_tokens == reference.following[()].total()
        expected = reference.scores(text_by_id[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )


def test_model_fitted_on_empty_corpus_scores_zero(table, tmp_path):
    model = fit_katz(table(DOCS, []), str(tmp_path), order=2)
    assert score_documents(model, table(DOCS, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_fit_does_not_overwrite_existing_model(table, model):
    with pytest.raises(FileExistsError):
        fit_katz(table(DOCS, []), model.path, order=2)
