"""Score texts with a sharded `katz` model that is too large to fit on a single machine.

Each chunk of texts sends lookup requests for its distinct n-grams to the shards, receives their
counts and backoff weights in the same order, and evaluates the backoff recursion for every token.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from backthen.llm import ngram_blocks as blocks
from backthen.llm.katz import KatzModel, fit_and_encode
from backthen.llm.ngram_blocks import PADDING_ID, BLOCK_SCHEMA, Groups
from backthen.llm.runtime import Workspace, workspace
from backthen.llm.word_chunks import Chunk, iter_rows, tokenize, with_word_ids
from backthen.llm.words import run_sums, to_numpy
from backthen.stores.scratch import materialize, temporary_copy

_BATCHES_PER_BLOCK = 32


def score_documents(
    model: KatzModel, docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score each row's full text and return `(doc_id, n_tokens, n_known, base_score, score)`.

    `score` is the text's log10 probability, and `base_score` is the same under the unigram model.
    `n_known` counts in-vocabulary tokens. See `katz` for how nulls and duplicate rows are handled.
    """
    with workspace(docs.sparkSession) as ws:
        with temporary_copy(
            tokenize(docs, id, text, lit(False)), "tokens"
        ) as tokenized:
            vocabulary = model.vocabulary(docs.sparkSession)
            chunks = ws.table(with_word_ids(tokenized, vocabulary), "chunks")
        return materialize(_score_chunks(model, chunks, ws), "scores")


def fit_and_score(
    docs: DataFrame,
    path: str,
    order: int,
    is_train: Column,
    id: str = "doc_id",
    text: str = "text",
) -> tuple[KatzModel, DataFrame]:
    """Fit on the rows where `is_train` is true and score all rows, reading each text only once."""
    with workspace(docs.sparkSession) as ws:
        model, chunks = fit_and_encode(docs, path, order, id, text, is_train, ws)
        return model, materialize(_score_chunks(model, chunks, ws), "scores")


def _score_chunks(model: KatzModel, chunks: DataFrame, ws: Workspace) -> DataFrame:
    spark, order = chunks.sparkSession, model.order
    n_input_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    n_shards = blocks.choose_shard_count(spark, max(n_input_tokens, model.n_tokens))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            requests = blocks.blocks_by_shard(
                _extract_ngrams(Chunk.of(row), order)[0], n_shards
            )
            yield requests.append_column(
                "asker", pa.repeat(row["chunk"][0], len(requests))
            )

    def evaluate(row: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_chunk(model, n_shards, row, responses)

    requests = chunks.drop("doc_ids").mapInArrow(
        build_requests, f"{BLOCK_SCHEMA}, asker long"
    )
    cogrouped = requests.groupBy("shard").cogroup(
        _load_model_blocks(spark, model, n_shards).groupBy("shard")
    )
    responses = ws.table(
        cogrouped.applyInArrow(_lookup_ngram_stats, requests.schema), "answers"
    )
    schema = (
        f"doc_id {chunks.schema['doc_ids'].dataType.elementType.simpleString()}, "
        "n_tokens long, n_known long, base_score double, score double"
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(evaluate, schema)
    )


def _load_model_blocks(
    spark: SparkSession, model: KatzModel, n_shards: int
) -> DataFrame:
    """Load the n-gram and context tables as blocks of n-gram, count, total and backoff weight."""

    def shard_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            *ids, counts, _ = blocks.unpack(row["block"][0])
            zeros = np.zeros_like(counts)
            yield blocks.blocks_by_shard([*ids, counts, zeros, zeros], n_shards)

    def shard_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_BLOCK):
            *ids, totals, backoffs = map(
                to_numpy, pa.Table.from_batches(batch_group).columns
            )
            zeros = np.zeros_like(totals)
            yield blocks.blocks_by_shard(
                [*ids, zeros, totals, backoffs.view(np.int64)], n_shards
            )

    count_blocks = model.partitions(spark).mapInArrow(shard_ngrams, BLOCK_SCHEMA)
    return count_blocks.union(
        model.contexts(spark).mapInArrow(shard_contexts, BLOCK_SCHEMA)
    )


def _extract_ngrams(
    chunk: Chunk, order: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return a chunk's distinct n-grams and, per order, the index of the one ending at each token."""
    windows = chunk.windows(order)
    codes = chunk.tokens
    by_order = [[chunk.word_ids]]
    ngram_indices = [codes]
    for n in range(2, order + 1):
        codes, first_indices = Groups.within(codes, windows[n - 1])
        ngram_indices.append(
            codes + sum(len(lower_order[0]) for lower_order in by_order)
        )
        by_order.append([ids[first_indices] for ids in windows[:n]])
    padded = [
        cols + [np.full(len(cols[0]), PADDING_ID)] * (order - len(cols))
        for cols in by_order
    ]
    return list(map(np.concatenate, zip(*padded))), ngram_indices


def _lookup_ngram_stats(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Replace each requested n-gram block with its counts, totals and backoff weights.

    N-grams in `asked` that are missing from the model blocks in `known` get zeros.
    """
    if not len(asked):
        return asked
    requests = [blocks.unpack(block) for block in asked["block"]]
    order = len(requests[0])
    sizes = [len(ngrams[0]) for ngrams in requests]
    entries = blocks.unpack_all(known["block"]) or [np.empty(0, np.int64)] * (order + 3)
    codes, first_indices = Groups.of(
        *map(np.concatenate, zip(entries[:order], *requests))
    )
    entry_codes, *request_codes = np.split(
        codes, np.cumsum([len(entries[0]), *sizes[:-1]])
    )
    stats = np.zeros((3, len(first_indices)), np.int64)
    for stat, values in zip(stats, entries[order:]):
        np.maximum.at(stat, entry_codes, values)
    responses = pa.array(
        [blocks.pack(stats.take(indices, axis=1)) for indices in request_codes],
        pa.binary(),
    )
    return asked.set_column(asked.column_names.index("block"), "block", responses)


def _score_chunk(
    model: KatzModel, n_shards: int, row: pa.Table, responses: pa.Table
) -> pa.Table:
    chunk = Chunk.of(row)
    positions = _lookup_result_positions(chunk, model.order, n_shards)
    counts, totals, backoffs = blocks.unpack_all(responses.sort_by("shard")["block"])
    within_text = [ids != PADDING_ID for ids in chunk.windows(model.order)]

    def compute_probabilities(n: int) -> np.ndarray:
        """Return the probability of each token given the preceding `n - 1` tokens."""
        if n == 1:
            return (model.discounted(1, chunk.word_counts) / model.smoothed_tokens)[
                chunk.tokens
            ]
        count = counts[positions[n - 1]]
        context = np.roll(positions[n - 2], 1)
        context_seen = within_text[n - 1] & (totals[context] > 0)
        result = compute_probabilities(n - 1) * np.where(
            context_seen, backoffs.view(np.float64)[context], 1
        )
        ngram_seen = context_seen & (count > 0)
        result[ngram_seen] = (
            model.discounted(n, count[ngram_seen]) / totals[context[ngram_seen]]
        )
        return result

    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "n_tokens": chunk.lengths,
            "n_known": run_sums((chunk.word_counts > 0)[chunk.tokens], chunk.lengths),
            "base_score": run_sums(np.log10(compute_probabilities(1)), chunk.lengths),
            "score": run_sums(
                np.log10(compute_probabilities(model.order)), chunk.lengths
            ),
        }
    )


def _lookup_result_positions(
    chunk: Chunk, order: int, n_shards: int
) -> list[np.ndarray]:
    """Return, per order, the position of each token's n-gram in the lookup responses.

    Responses omit their n-gram keys and are sorted by shard, then by request order.
    """
    ngrams, ngram_indices = _extract_ngrams(chunk, order)
    request_order = np.argsort(blocks.assign_shards(ngrams, n_shards), kind="stable")
    response_positions = np.empty(len(request_order), np.int32)
    response_positions[request_order] = np.arange(len(request_order))
    return [response_positions[indices] for indices in ngram_indices]
