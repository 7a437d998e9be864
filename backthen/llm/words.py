"""Represent batches of texts as flat word arrays for vectorized processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        lengths = run_sums(to_numpy(is_nonempty), to_numpy(token_lists.value_lengths()))
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        return cls(encoded.dictionary, to_numpy(encoded.indices), lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, vocab_weights: pa.Array) -> np.ndarray:
        """Sum the word weights for each text, given one weight per vocabulary entry."""
        return run_sums(to_numpy(vocab_weights)[self.ids], self.lengths)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array without nulls to a NumPy array. The result may be read-only."""
    return values.to_numpy(zero_copy_only=False)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive runs of the given lengths. An empty run sums to zero."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def dense_codes(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based codes, in order of first occurrence."""
    return to_numpy(pa.array(values).dictionary_encode().indices)


def pair_codes(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return `dense_codes` for `(code, value)` pairs, with one unique code per distinct pair."""
    return dense_codes(
        codes.astype(np.int64) * (int(values.max(initial=0)) + 1) + values
    )


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag first occurrences in `dense_codes` output, where the running maximum increases."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield batch slices of about `max_bytes` to bound task memory. Texts are never split.

    Workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    ends = np.cumsum(to_numpy(pc.binary_length(texts)).astype(np.int64) + 1)
    if len(ends):
        n_slices = -(-int(ends[-1]) // max_bytes)
        bounds = np.unique(
            np.searchsorted(ends, np.linspace(0, ends[-1], n_slices + 1), side="right")
        )
        yield from map(slice, bounds[:-1].tolist(), bounds[1:].tolist())
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
