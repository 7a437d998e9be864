"""Extract the main text of a web page as the maximum-scoring subsequence of its tokens.

Words have positive scores and tags negative scores, and a linear scan finds the contiguous span
with the maximum sum (Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation", 2009). Weights are fitted to maximise the likelihood of each training
page's labelled span among all its spans. Each page is used twice, with and without its landmarks
and class names, so the weights generalise to pages that lack them.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from backthen.functions.columns import column
from backthen.llm.markup import TokenKind, Page
from backthen.llm.page_tokens import Span, Tokens
from backthen.llm.runtime import bounded_sample, prepare_workers, clean_text

Weights = Mapping[TokenKind, float]

# Initial weights for fitting. Token kinds absent from the training data keep these values.
PRIOR_WEIGHTS: Weights = {
    TokenKind.WORD: 1.0,
    TokenKind.LINK_WORD: 0.01,
    TokenKind.ARTICLE_WORD: 1.0,
    TokenKind.ASIDE_WORD: 0.001,
    TokenKind.INLINE_TAG: -0.1,
    TokenKind.BREAK_TAG: -0.1,
    TokenKind.PARAGRAPH_TAG: -0.1,
    TokenKind.LIST_TAG: -0.5,
    TokenKind.BOX_TAG: -2.0,
    TokenKind.CONTAINER_TAG: -15.0,
    TokenKind.ARTICLE_TAG: -0.01,
    TokenKind.ASIDE_TAG: -2.0,
}

_SIGNS = np.array([1 if kind <= TokenKind.ASIDE_WORD else -1 for kind in TokenKind])
_MIN_WEIGHT = 1e-6
_EPOCHS = 6
_LEARNING_RATE = 0.3


def fit_weights(
    pages: DataFrame,
    html: str = "html",
    label: str | None = None,
    sample_size: int = 500,
) -> Weights:
    """Fit token weights on a hash-based sample of at most `sample_size` labelled pages.

    `label` names a column holding each page's main text, or null if unknown. If omitted, pages with
    an `<article>` element use it as their label. Tokenization runs on the executors. Returns
    `PRIOR_WEIGHTS` if there are no labelled pages.
    """
    prepare_workers(pages.sparkSession)
    label_expr = column(label) if label else lit(None).cast("string")
    labelled = pages.select(
        clean_text(html).alias("html"), label_expr.alias("label")
    ).filter(col("label").isNotNull() if label else col("html").contains("<article"))
    sample = bounded_sample(labelled, sample_size, labelled.count(), col("html"))
    schema = "kinds array<long>, counts array<long>, start long, end long"
    examples = [
        (np.array(kinds), np.array(counts), (start, end))
        for kinds, counts, start, end in sample.mapInArrow(
            _build_training_examples, schema
        ).collect()
    ]
    return dict(zip(TokenKind, _maximise_likelihood(examples).tolist()))


def extract_main_text(
    pages: DataFrame,
    weights: Weights = PRIOR_WEIGHTS,
    html: str = "html",
    text: str = "text",
) -> DataFrame:
    """Extract the main text from each row's full HTML, adding or overwriting the `text` column.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. Null, empty and boilerplate-only pages yield an empty string.
    Other columns and duplicate rows are preserved, and no shuffle is required.
    """
    weight_vector = np.array([weights[kind] for kind in TokenKind])

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(source.as_py(), weight_vector) for source in batch],
            pa.string(),
        )

    prepare_workers(pages.sparkSession)
    return pages.withColumn(text, arrow_udf(extract, "string")(clean_text(html)))


def extract_page_text(source: str, weights: np.ndarray) -> str:
    """Extract the main text of one page, given `weights` in `TokenKind` order."""
    tokens = Tokens.marked(Page.parse(source))
    return tokens.text(find_max_sum_span(weights[tokens.kinds] * tokens.counts))


def find_max_sum_span(scores: np.ndarray) -> Span:
    """Return the maximum-sum span (earliest on ties), or an empty span if no score is positive."""
    prefix_sums = np.concatenate(([0], np.cumsum(scores)))
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return end - int(prefix_sums[end::-1].argmin()), end


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, label in zip(batch["html"], batch["label"]):
            page = Page.parse(source.as_py())
            plain = Tokens.plain(page)
            marked = Tokens.marked(page)
            span = _align(plain, label.as_py()) if label.is_valid else marked.article
            start, end = span or (0, 0)
            for tokens in (plain, marked):
                if start < end and tokens.counts[start] and tokens.counts[end - 1]:
                    row = {
                        "kinds": tokens.kinds.tolist(),
                        "counts": tokens.counts.tolist(),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [row | {"start": start, "end": end}]
                    )


def _align(tokens: Tokens, label: str) -> Span:
    """Return the span whose word runs best match the labelled main text."""
    label_text = " ".join(label.split())
    match_scores = [
        1 if " ".join(text.split()) in label_text else -1 for text in tokens.page.texts
    ]
    return find_max_sum_span(
        tokens.counts * (tokens.kinds <= TokenKind.ASIDE_WORD) * np.array(match_scores)
    )


def _maximise_likelihood(
    examples: Sequence[tuple[np.ndarray, np.ndarray, Span]],
) -> np.ndarray:
    """Fit weights with projected AdaGrad, keeping word weights positive and tag weights negative."""
    weights = np.array([PRIOR_WEIGHTS[kind] for kind in TokenKind])
    squared_grad_sum = np.ones(len(TokenKind))
    for kinds, counts, span in [*examples] * _EPOCHS:
        is_word = (kinds <= TokenKind.ASIDE_WORD) & (counts > 0)
        residuals = -_span_marginals(weights[kinds] * counts, is_word)
        residuals[slice(*span)] += 1
        gradient = np.bincount(kinds, residuals * counts, len(TokenKind))
        squared_grad_sum += np.square(gradient)
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        weights = _SIGNS * np.maximum(_SIGNS * weights, _MIN_WEIGHT)
    return weights


def _span_marginals(scores: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    """Return each token's probability of being in the span, under a softmax over span sums.

    Spans must start and end with word tokens.
    """
    prefix_sums = np.cumsum(scores)
    start_scores = np.where(is_word, scores - prefix_sums, -np.inf)
    end_scores = np.where(is_word, prefix_sums, -np.inf)
    end_logits = end_scores + np.logaddexp.accumulate(start_scores)
    start_logits = start_scores + np.logaddexp.accumulate(end_scores[::-1])[::-1]
    log_normalizer = np.logaddexp.reduce(end_logits)
    end_probs = np.exp(end_logits - log_normalizer)
    return np.cumsum(np.exp(start_logits - log_normalizer) - end_probs) + end_probs
