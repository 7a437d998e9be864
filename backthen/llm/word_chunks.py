"""Tokenize a corpus into chunks of whole texts and map words to ids with a sharded vocabulary."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, crc32, monotonically_increasing_id

from backthen.functions.columns import column
from backthen.llm.ngram_blocks import (
    PADDING_ID,
    pack,
    rows_by_shard,
    choose_shard_count,
    unpack,
    unpack_all,
)
from backthen.llm.runtime import prepare_workers, clean_text
from backthen.llm.words import Words, run_offsets, iter_batch_slices, to_numpy

UNKNOWN_ID = 1
# Words are never empty, so the empty string is a safe separator between texts.
BOUNDARY_TOKEN = ""

_CHUNK_BYTES = 9 << 20


def tokenize(docs: DataFrame, id: str, text: str, is_training: Column) -> DataFrame:
    """Return one row per chunk, with its distinct `words` and its `tokens` as indices into them.

    `counts` holds each word's frequency in the texts where `is_training` is true. Materialize the
    result before use, because chunk ids are nondeterministic until then.
    """
    prepare_workers(docs.sparkSession)
    df = docs.select(
        column(id).alias("id"),
        clean_text(text).alias("text"),
        is_training.eqNullSafe(True).alias("learn"),
    )
    schema = (
        f"doc_ids array<{df.schema['id'].dataType.simpleString()}>, learn array<boolean>, "
        "lengths array<long>, n_tokens long, tokens binary, "
        "n_words long, words string, counts binary"
    )
    return df.mapInArrow(_tokenize_batches, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def count_words(chunks: DataFrame) -> DataFrame:
    """Return `(word, id, count)` per training word. Frequent words get small ids that pack well."""
    sharded_words, n_shards = _words_by_shard(chunks)

    def count_shard(shard: pa.Table) -> pa.Table:
        words = _split_words(shard["words"]).dictionary_encode()
        _, partial_counts = unpack_all(shard["block"])
        counts = np.bincount(to_numpy(words.indices), partial_counts).astype(np.int64)
        ranked = np.argsort(-counts)[: np.count_nonzero(counts)]
        ids = (
            np.arange(len(ranked)) * n_shards
            + shard["shard"][0].as_py()
            + UNKNOWN_ID
            + 1
        )
        return pa.table(
            {"word": words.dictionary.take(ranked), "id": ids, "count": counts[ranked]}
        )

    return sharded_words.groupBy("shard").applyInArrow(
        count_shard, "word string, id long, count long"
    )


def with_word_ids(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each chunk's words with their vocabulary ids and counts; see `Chunk`."""
    sharded_words, n_shards = _words_by_shard(chunks)
    shard = crc32(col("word").cast("binary")) % n_shards
    vocab_by_shard = vocabulary.withColumn("shard", shard).groupBy("shard")
    cogrouped = sharded_words.groupBy("shard").cogroup(vocab_by_shard)
    lookup_results = cogrouped.applyInArrow(_lookup_words, "chunk long, block binary")
    entries = lookup_results.groupBy("chunk").agg(
        collect_list("block").alias("entries")
    )
    return chunks.drop("n_words", "words", "counts").join(entries, "chunk")


@dataclass(frozen=True)
class Chunk:
    """An unpacked row of `with_word_ids`. Each text ends with the boundary token."""

    tokens: np.ndarray
    lengths: np.ndarray
    word_ids: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "Chunk":
        """Unpack the first row of a table."""
        indices, *ids_and_counts = unpack_all(row["entries"][0].values)
        lookup = np.empty((2, len(indices)), np.int64)
        lookup[:, indices] = ids_and_counts
        (tokens,) = unpack(row["tokens"][0])
        return cls(tokens, to_numpy(row["lengths"][0].values), *lookup)

    def only(self, text_mask: np.ndarray) -> "Chunk":
        """Return a chunk containing only the texts selected by a boolean mask."""
        tokens = self.tokens[np.repeat(text_mask, self.lengths)]
        return Chunk(tokens, self.lengths[text_mask], self.word_ids, self.word_counts)

    def windows(self, order: int) -> list[np.ndarray]:
        """Return each token's n-gram as lagged id arrays, padded before its text's start boundary."""
        ids = self.word_ids[self.tokens]
        windows = [ids, np.roll(ids, 1)]
        while len(windows) < order:
            windows.append(np.roll(windows[-1], 1))
            windows[-1][run_offsets(self.lengths)[:-1]] = PADDING_ID
        return windows


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches into single-row batches."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _CHUNK_BYTES):
            docs = batch[batch_slice]
            words = Words.of(pc.ascii_lower(docs["text"]))
            vocab = pa.concat_arrays(
                [words.vocabulary.cast(pa.string()), pa.array([BOUNDARY_TOKEN])]
            )
            tokens = np.insert(words.ids, np.cumsum(words.lengths), len(vocab) - 1)
            lengths = words.lengths + 1
            training_tokens = tokens[np.repeat(to_numpy(docs["learn"]), lengths)]
            yield pa.record_batch(
                {
                    "doc_ids": _singleton_list(docs["id"]),
                    "learn": _singleton_list(docs["learn"]),
                    "lengths": _singleton_list(pa.array(lengths)),
                    "n_tokens": [len(tokens)],
                    "tokens": [pack([tokens])],
                    "n_words": [len(vocab)],
                    "words": _join_words(vocab),
                    "counts": [
                        pack([np.bincount(training_tokens, minlength=len(vocab))])
                    ],
                }
            )


def _words_by_shard(chunks: DataFrame) -> tuple[DataFrame, int]:
    """Hash-partition each chunk's words into shards, with a block of their indices and counts."""
    n_shards = choose_shard_count(
        chunks.sparkSession, chunks.agg(F.sum("n_words")).first()[0] or 0
    )

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words, (counts,) = _split_words(row["words"]), unpack(row["counts"][0])
            hashes = np.fromiter(
                map(zlib.crc32, to_numpy(words.cast(pa.binary()))), np.int64
            )
            shard_ids, groups = rows_by_shard(
                (hashes % n_shards).astype(np.min_scalar_type(n_shards))
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "chunk": pa.repeat(row["chunk"][0], len(groups)),
                    "words": pa.concat_arrays(
                        [_join_words(words.take(indices)) for indices in groups]
                    ),
                    "block": [pack([indices, counts[indices]]) for indices in groups],
                }
            )

    schema = "shard long, chunk long, words string, block binary"
    return (
        chunks.select("chunk", "words", "counts").mapInArrow(partition_words, schema),
        n_shards,
    )


def _lookup_words(asked: pa.Table, known: pa.Table) -> pa.Table:
    vocab_indices = pc.index_in(
        _split_words(asked["words"]), known["word"].combine_chunks()
    )
    ids = to_numpy(known["id"].take(vocab_indices).fill_null(UNKNOWN_ID))
    counts = to_numpy(known["count"].take(vocab_indices).fill_null(0))
    indices_by_chunk = [unpack(block)[0] for block in asked["block"]]
    ends = np.cumsum([len(indices) for indices in indices_by_chunk], dtype=np.int64)
    result_blocks = map(
        pack, zip(indices_by_chunk, np.split(ids, ends), np.split(counts, ends))
    )
    return pa.table(
        {"chunk": asked["chunk"], "block": pa.array(result_blocks, pa.binary())}
    )


def _singleton_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _join_words(words: pa.Array) -> pa.Array:
    return pc.binary_join(_singleton_list(words), " ")


def _split_words(joined: pa.Array | pa.ChunkedArray) -> pa.Array:
    words = pc.list_flatten(pc.split_pattern(joined.cast(pa.string()), " "))
    return words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
