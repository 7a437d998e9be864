"""Byte-level BPE for DataFrames: encoding, decoding, and incremental re-encoding after edits.

Text is pre-tokenized with a split pattern, and each match is encoded independently using the
prefix table from `bpe_vocabulary`. Special tokens are not used. No shuffle is required, and only
the rank file is broadcast.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, concat, greatest, least, lit

from backthen.functions.columns import column
from backthen.llm.bpe_vocabulary import Vocabulary, parse_ranks
from backthen.llm.runtime import prepare_workers, clean_text
from backthen.llm.words import run_offsets, iter_batch_slices, to_numpy
from backthen.stores.location import Location

# Pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Split pattern matches never cross, or look ahead past, the start of a whitespace run.
_NEXT_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|\Z")
_PREVIOUS_BOUNDARY = regex.compile(r"(?r)(?<=\S)(?=\s)|\A")
# Leading bytes of UTF-8 whitespace characters.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_SLICE_BYTES = 5 << 20
_DECODE_BATCH_ROWS = 256


class Tokenizer:
    """BPE tokenizer that loads and broadcasts a rank file from any Spark-supported file system."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self._ranks = spark.sparkContext.broadcast(Location(spark, path).read_text())

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> "Tokenizer":
        """Load a rank file by name from `directory`, defaulting to the local `TOKENIZER_DIR`."""
        directory = directory or "file://" + os.path.abspath(
            os.environ["TOKENIZER_DIR"]
        )
        return cls(spark, f"{directory}/{name}")

    def encode(
        self, docs: DataFrame, text: str = "text", ids: str = "ids"
    ) -> DataFrame:
        """Add the token ids of each row's full text; null or empty text yields an empty array.

        Overwrites the `ids` column if it exists. Other columns and duplicate rows are preserved.
        """
        ranks = self._ranks

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _load_vocabulary(ranks.value)
            for batch in batches:
                for chunk in iter_batch_slices(batch, _SLICE_BYTES):
                    yield _encode(vocabulary, batch[chunk])

        return docs.withColumn(
            ids, arrow_udf(encode_batches, "array<int>")(clean_text(text))
        )

    def decode(
        self, docs: DataFrame, ids: str = "ids", decoded: str = "decoded"
    ) -> DataFrame:
        """Decode each row's token ids to bytes, adding or overwriting the `decoded` column.

        The result is null if the array is null or contains a null or unknown id.
        """
        ranks = self._ranks

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_table = _build_token_table(ranks.value)
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield _decode(
                        token_table, batch[start : start + _DECODE_BATCH_ROWS]
                    )

        return docs.withColumn(
            decoded, arrow_udf(decode_batches, "binary")(column(ids))
        )

    def edit(
        self,
        docs: DataFrame,
        start: Column,
        end: Column,
        replacement: Column,
        text: str = "text",
        ids: str = "ids",
    ) -> DataFrame:
        """Replace code points `[start, end)` in already encoded texts and update their token ids.

        The result matches a full `encode`, but only the words around the edit are re-encoded.
        Positions are zero-based and clamped to the text bounds. A null position means the end of
        the text, and a null `replacement` is treated as an empty string.
        """
        ranks, old_text = self._ranks, clean_text(text)
        length = F.length(old_text)
        start = greatest(least(start, length), lit(0))
        end = greatest(least(end, length), start)
        replacement = coalesce(replacement, lit(""))

        def edit_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                for chunk in iter_batch_slices(columns[0], _SLICE_BYTES):
                    yield _reencode_edits(
                        _load_vocabulary(ranks.value),
                        *(values[chunk] for values in columns),
                    )

        new_ids = arrow_udf(edit_batches, "array<int>")(
            old_text, column(ids), start, end, replacement
        )
        new_text = concat(
            F.left(old_text, start), replacement, F.right(old_text, length - end)
        )
        return docs.withColumns({text: new_text, ids: new_ids})

    def append(
        self, docs: DataFrame, suffix: Column, text: str = "text", ids: str = "ids"
    ) -> DataFrame:
        """Append `suffix` to each text and update its token ids via `edit`."""
        end = lit(None).cast("int")
        return self.edit(docs, end, end, suffix, text, ids)


@lru_cache(maxsize=1)
def _load_vocabulary(ranks: str) -> Vocabulary:
    return Vocabulary(parse_ranks(ranks))


@lru_cache(maxsize=1)
def _build_token_table(ranks: str) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode texts to token ids, processing each distinct word and piece only once."""
    words, text_offsets = _split_before_words(texts)
    word_pieces = [
        _SPLIT_REGEX.findall(word, concurrent=False)
        for word in to_numpy(words.dictionary)
    ]
    pieces = pa.array(chain.from_iterable(word_pieces), pa.binary()).dictionary_encode()
    ids_by_piece = vocabulary.encode(pieces.dictionary).take(pieces.indices)
    ids_by_word = _concat_lists(
        ids_by_piece, run_offsets(np.fromiter(map(len, word_pieces), np.int64))
    )
    return _concat_lists(ids_by_word.take(words.indices), text_offsets)


def _split_before_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before spaces not followed by whitespace; return the words and per-text offsets.

    This is safe because a split pattern match always starts at such a space, and earlier matches
    never look ahead past it.
    """
    content = pa.py_buffer(b"".join(to_numpy(texts.cast(pa.binary()))))
    byte_values = np.frombuffer(content, np.uint8)
    text_offsets = run_offsets(to_numpy(pc.binary_length(texts)))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & ~_MAY_BE_SPACE[byte_values[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _reencode_edits(vocabulary: Vocabulary, *columns: pa.Array) -> pa.ListArray:
    """Re-encode the span between the word boundaries around each edit, reusing all other ids."""
    unchanged_ids, edited_texts = [], []
    for text, ids, start, end, replacement in zip(
        *(values.to_pylist() for values in columns)
    ):
        left, right, ids = 0, len(text), ids or []
        if ids:
            left = _PREVIOUS_BOUNDARY.search(text, 0, start).start()
            right = _NEXT_BOUNDARY.search(text, min(end + 1, len(text))).start()
        byte_offsets = [len(text[:boundary].encode()) for boundary in (left, right)]
        prefix_end, suffix_start = np.searchsorted(
            run_offsets(vocabulary.sizes[ids]), byte_offsets
        )
        unchanged_ids.append((ids[:prefix_end], ids[suffix_start:]))
        edited_texts.append(text[left:start] + replacement + text[end:right])
    encoded = _encode(vocabulary, pa.array(edited_texts)).to_pylist()
    return pa.array(
        [a + new + b for (a, b), new in zip(unchanged_ids, encoded)],
        pa.list_(pa.int32()),
    )


def _decode(token_table: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_table)))
    offsets = run_offsets(id_lists.value_lengths().fill_null(0).to_numpy()).astype(
        np.int32
    )
    tokens = token_table.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )
