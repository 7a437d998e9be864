"""A Katz backoff language model over all n-grams of a corpus, stored in partitioned tables.

The probability of an observed n-gram comes from its Good-Turing discounted count. The mass removed
by discounting is redistributed to the context's unseen words, in proportion to their lower-order
probabilities, using a backoff weight that makes the context's probabilities sum to one (Katz,
"Estimation of Probabilities from Sparse Data", 1987). Unigrams, including one unknown-word token,
use add-0.5 smoothing. There is no minimum count cutoff.

A text is tokenized into words, with A to Z lowercased, followed by one end-of-text token. Null text
is treated as empty and yields only that token. Null ids and duplicate rows are trained on and
scored like any others, extra columns are ignored, and empty input returns no rows. A model trained
on no data returns scores of zero.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, posexplode, struct

from backthen.functions.columns import column, union_all
from backthen.llm import ngram_blocks as blocks
from backthen.llm.ngram_blocks import PADDING_ID, BLOCK_SCHEMA, Groups
from backthen.llm.runtime import Workspace, prepare_workers, workspace
from backthen.llm.word_chunks import (
    Chunk,
    count_words,
    iter_rows,
    tokenize,
    with_word_ids,
)
from backthen.llm.words import to_numpy
from backthen.operators.skew import salted_join
from backthen.stores.location import Location
from backthen.stores.parquet import write_parquet
from backthen.stores.scratch import temporary_copy

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_PARTITION_SCHEMA = "shard long, block binary, frequencies array<long>, n long"


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. These fields are stored in `model.json` under `path`, next to its tables.

    `discounts[n - 2][c]` is the discount factor for an n-gram with count `c`; the last entry
    applies to all higher counts. In the tables, `w0` is the id of the last word, `w1` is the id of
    the preceding word, and so on.
    """

    path: str
    order: int
    n_tokens: int
    n_types: int
    discounts: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model saved by `fit_katz`. Raises `FileNotFoundError` if fitting never finished."""
        return cls(
            **json.loads(Location(spark, f"{path}/model.json").read_text())
            | {"path": path}
        )

    @property
    def smoothed_tokens(self) -> float:
        """The denominator of the add-0.5 smoothed unigram probabilities."""
        return self.n_tokens + 0.5 * (self.n_types + 1)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Return discounted counts for observed n-grams, or add-0.5 smoothed counts for unigrams."""
        if n == 1:
            return counts + 0.5
        return counts * np.take(self.discounts[n - 2], counts, mode="clip")

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Read the `(word, id, count)` table. The empty string is the end-of-text token."""
        return spark.read.parquet(f"{self.path}/vocabulary")

    def partitions(self, spark: SparkSession) -> DataFrame:
        """Read the packed `ngrams` blocks, one row per shard and order `n` >= 2."""
        return _read_partitions(spark, self.path)

    def ngrams(self, spark: SparkSession) -> DataFrame:
        """Return `(w0.., count, suffix_count)`. The suffix is the n-gram without its first word."""
        col_names = [*word_columns(self.order), "count", "suffix_count"]

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield pa.record_batch(blocks.unpack(row["block"][0]), col_names)

        prepare_workers(spark)
        return self.partitions(spark).mapInArrow(
            unpack, ", ".join(f"{name} long" for name in col_names)
        )

    def contexts(self, spark: SparkSession) -> DataFrame:
        """Return `(w0.., total, backoff)` for the observed contexts of every length."""
        return union_all(
            spark.read.parquet(self.contexts_path(n)) for n in range(1, self.order)
        )

    def contexts_path(self, length: int) -> str:
        """Return the path of the table of contexts with `length` words."""
        return f"{self.path}/contexts/n={length}"


def fit_katz(docs: DataFrame, path: str, order: int, text: str = "text") -> KatzModel:
    """Fit a model on all rows and save it to a new directory."""
    texts = docs.select(lit(0).alias("id"), column(text).alias("text"))
    with workspace(docs.sparkSession) as ws:
        return fit_and_encode(texts, path, order, "id", "text", lit(True), ws)[0]


def fit_and_encode(
    docs: DataFrame,
    path: str,
    order: int,
    id: str,
    text: str,
    is_train: Column,
    ws: Workspace,
) -> tuple[KatzModel, DataFrame]:
    """Fit on rows where `is_train` is true. Return the model and all rows as chunks of word ids."""
    spark = docs.sparkSession
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    if Location(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    with temporary_copy(tokenize(docs, id, text, is_train), "tokens") as tokenized:
        vocabulary = write_parquet(count_words(tokenized), f"{path}/vocabulary")
        chunks = ws.table(with_word_ids(tokenized, vocabulary), "chunks")
    n_tokens, n_types = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()

    n_shards = blocks.choose_shard_count(spark, n_tokens)
    _count_ngrams(chunks, order, n_shards).write.partitionBy("n").parquet(
        f"{path}/ngrams"
    )
    shard_frequencies = _read_partitions(spark, path).select(
        "n", posexplode("frequencies")
    )
    frequencies = np.zeros((order - 1, MAX_DISCOUNTED_COUNT + 2))
    for n, count, n_ngrams in (
        shard_frequencies.groupBy("n", "pos").sum("col").collect()
    ):
        frequencies[n - 2, count] = n_ngrams
    model = KatzModel(
        path, order, n_tokens, n_types, list(map(good_turing, frequencies))
    )

    lower_contexts = None
    for n in range(2, order + 1):
        contexts = _with_backoff_weights(
            _context_sums(spark, model, n, n_shards), model, n, lower_contexts
        )
        lower_contexts = write_parquet(contexts, model.contexts_path(n - 1))
    Location(spark, f"{path}/model.json").write_text(json.dumps(asdict(model)))
    return model, chunks


def good_turing(frequencies: np.ndarray) -> list[float]:
    """Compute Katz discount factors from counts of counts, using 1 where no valid estimate exists."""
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * frequencies[-1] / frequencies[1]
        turing_ratios = (counts + 1) * frequencies[2:] / (counts * frequencies[1:-1])
        discounts = (turing_ratios - correction) / (1 - correction)
    return [
        1.0,
        *np.where((discounts > 0) & (discounts < 1), discounts, 1.0).tolist(),
        1.0,
    ]


def word_columns(order: int) -> list[str]:
    """Return the names of the word id columns in a model's tables."""
    return [f"w{offset}" for offset in range(order)]


def _read_partitions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/ngrams")


def _count_ngrams(chunks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Count n-grams of all orders in one shuffle, along with a histogram of the low counts."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            chunk = Chunk.of(row).only(to_numpy(row["learn"][0].values))
            windows, codes = chunk.windows(order), chunk.tokens
            for lagged_ids in windows[1:]:
                codes, first_indices = Groups.within(codes, lagged_ids)
            counts = [
                np.bincount(codes),
                chunk.word_counts[chunk.tokens[first_indices]],
            ]
            yield blocks.blocks_by_shard(
                [ids[first_indices] for ids in windows] + counts, n_shards
            )

    def count_shard(shard: pa.Table) -> pa.Table:
        *ids, counts, suffix_counts = blocks.unpack_all(shard["block"])
        groups, partitions = Groups.of(ids[0]), []
        for n in range(2, order + 1):
            groups = Groups.within(groups.codes, ids[n - 1])
            totals = groups.sums(counts)[groups.codes]
            rows = groups.firsts[ids[n - 1][groups.firsts] != PADDING_ID]
            words = [col[rows] for col in ids[:n]] + [
                np.full(len(rows), PADDING_ID)
            ] * (order - n)
            block = blocks.pack([*words, totals[rows], suffix_counts[rows]])
            frequencies, _ = np.histogram(
                totals[rows], np.arange(MAX_DISCOUNTED_COUNT + 3) - 0.5
            )
            partitions.append((shard["shard"][0].as_py(), block, frequencies, n))
            suffix_counts = totals
        return pa.table(list(zip(*partitions)), ["shard", "block", "frequencies", "n"])

    partial_counts = chunks.drop("doc_ids").mapInArrow(count_chunks, BLOCK_SCHEMA)
    return partial_counts.groupBy("shard").applyInArrow(count_shard, _PARTITION_SCHEMA)


def _context_sums(
    spark: SparkSession, model: KatzModel, n: int, n_shards: int
) -> DataFrame:
    """Aggregate the n-grams of order `n` by context, summing over the words that follow it.

    `seen` is the total count, `freed` is the mass removed by discounting, and `taken` is the
    discounted count of the same words in the lower-order context.
    """
    word_cols = word_columns(model.order)

    def sum_by_context(
        contexts: list[np.ndarray], value_cols: list[np.ndarray]
    ) -> list[np.ndarray]:
        groups = Groups.of(*contexts[: n - 1])
        return [ids[groups.firsts] for ids in contexts] + [
            groups.sums(col) for col in value_cols
        ]

    def sum_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            _, *contexts, counts, suffix_counts = blocks.unpack(row["block"][0])
            leftover_mass = counts - model.discounted(n, counts)
            suffix_mass = model.discounted(n - 1, suffix_counts)
            sums = sum_by_context(
                [*contexts, np.full(len(counts), PADDING_ID)],
                [counts, leftover_mass, suffix_mass],
            )
            yield blocks.blocks_by_shard(
                [values.view(np.int64) for values in sums], n_shards
            )

    def sum_shard(shard: pa.Table) -> pa.Table:
        *contexts, counts, leftover_mass, suffix_mass = blocks.unpack_all(
            shard["block"]
        )
        sums = sum_by_context(
            contexts,
            [counts, leftover_mass.view(np.float64), suffix_mass.view(np.float64)],
        )
        return pa.table(sums, [*word_cols, "seen", "freed", "taken"])

    schema = (
        ", ".join(f"{name} long" for name in word_cols)
        + ", seen long, freed double, taken double"
    )
    partial_sums = (
        model.partitions(spark)
        .filter(F.col("n") == n)
        .mapInArrow(sum_partitions, BLOCK_SCHEMA)
    )
    return partial_sums.groupBy("shard").applyInArrow(sum_shard, schema)


def _with_backoff_weights(
    sums: DataFrame, model: KatzModel, n: int, lower_contexts: DataFrame | None
) -> DataFrame:
    """Compute each context's total count and backoff weight.

    The weight redistributes exactly the mass removed by discounting to the unseen words.
    """
    word_cols = word_columns(model.order)
    if lower_contexts is None:
        sums = sums.withColumn("shorter_total", lit(model.smoothed_tokens))
    else:
        suffix = struct(*word_cols[: n - 2]).alias("suffix")
        totals = lower_contexts.select(suffix, F.col("total").alias("shorter_total"))
        sums = salted_join(
            sums.select("*", suffix), totals, "suffix", spread_by=word_cols[n - 2]
        )
    # A context with no discounted counts leaves no mass for unseen words, so add one pseudocount.
    pseudocount = (F.col("freed") == 0).cast("long")
    total = F.col("seen") + pseudocount
    lower_unseen_mass = (F.col("shorter_total") - F.col("taken")) / F.col(
        "shorter_total"
    )
    backoff = (F.col("freed") + pseudocount) / total / lower_unseen_mass
    return sums.select(*word_cols, total.alias("total"), backoff.alias("backoff"))
