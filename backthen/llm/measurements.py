"""Text metrics for the quality rules and the classifier, computed in a single pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from backthen.llm.runtime import prepare_workers, clean_text
from backthen.llm.words import (
    WORD,
    Words,
    is_first_occurrence,
    pair_codes,
    run_sums,
    iter_batch_slices,
    to_numpy,
)

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_non_letters": "code points in words that are neither letters nor marks",
    "n_capitals": "upper-case letters",
    "n_letterless_words": "words without a letter",
    "n_short_words": "words of at most three code points",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words equal to the word before",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

_SCHEMA = StructType([StructField(name, LongType()) for name in MEASUREMENTS])
_SLICE_BYTES = 2 << 20
_WINDOW = 5


def measure_text(docs: DataFrame, text: str = "text") -> Column:
    """Return a struct of all `MEASUREMENTS` for the full text. Null or empty text yields zeros."""
    prepare_workers(docs.sparkSession)
    return arrow_udf(_measure_batches, _SCHEMA)(clean_text(text))


def _measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch, _SLICE_BYTES):
            words = Words.of(batch[batch_slice])
            metrics = (
                _character_metrics(words)
                | _repetition_metrics(words)
                | _line_metrics(batch[batch_slice])
            )
            fields = [pa.array(metrics[name], pa.int64()) for name in MEASUREMENTS]
            yield pa.StructArray.from_arrays(fields, list(MEASUREMENTS))


def _character_metrics(words: Words) -> dict[str, np.ndarray]:
    vocab = words.vocabulary
    word_lengths = pc.utf8_length(vocab)
    non_letter_counts = pc.count_substring_regex(vocab, r"[^\pL\pM]")
    return {
        "n_words": words.lengths,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocab, r"[#*$%&|<>]")),
        "n_non_letters": words.total(non_letter_counts),
        "n_capitals": words.total(pc.count_substring_regex(vocab, r"\p{Lu}")),
        "n_letterless_words": words.total(pc.equal(non_letter_counts, word_lengths)),
        "n_short_words": words.total(pc.less_equal(word_lengths, 3)),
        "n_sentence_ends": words.total(
            pc.match_substring_regex(vocab, r"[.?!。？！]$")
        ),
    }


def _repetition_metrics(words: Words) -> dict[str, np.ndarray]:
    # Include the text index in each code so that codes never collide across texts.
    codes = pair_codes(words.owners, words.ids)
    is_first = is_first_occurrence(codes)
    top_word_counts = np.zeros(len(words.lengths), np.int64)
    np.maximum.at(top_word_counts, words.owners[is_first], np.bincount(codes))
    return {
        "n_distinct_words": run_sums(is_first, words.lengths),
        "n_top_word": top_word_counts,
        "n_stutters": run_sums(np.diff(codes, prepend=-1) == 0, words.lengths),
        "n_repeat_words": run_sums(_in_repeated_window(codes), words.lengths),
    }


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram of length `_WINDOW`.

    Windows are extended one word at a time, keeping only those that still occur more than once.
    """
    starts = np.arange(max(len(codes) - _WINDOW + 1, 0))
    windows = codes[starts]
    for offset in range(1, _WINDOW):
        windows = pair_codes(windows, codes[starts + offset])
        is_repeated = np.bincount(windows)[windows] > 1
        starts = starts[is_repeated]
        windows = windows[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def _line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = to_numpy(lines_by_text.value_lengths())
    text_indices = np.repeat(np.arange(len(texts)), line_counts)
    codes = pair_codes(text_indices, to_numpy(lines.dictionary_encode().indices))
    has_word = to_numpy(pc.match_substring_regex(lines, WORD))
    starts_with_bullet = to_numpy(pc.match_substring_regex(lines, r"^\s*[-*•‣◦▪]\s"))
    ends_with_ellipsis = to_numpy(pc.match_substring_regex(lines, r"(\.\.\.|…)\s*$"))
    return {
        "n_lines": run_sums(has_word, line_counts),
        "n_dup_lines": run_sums(has_word & ~is_first_occurrence(codes), line_counts),
        "n_bullet_lines": run_sums(starts_with_bullet, line_counts),
        "n_ellipsis_lines": run_sums(ends_with_ellipsis, line_counts),
    }
