"""Quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is modelled as a Gaussian over transformed measurements. Its covariance is shrunk toward
the pooled covariance and then toward the overall variances (Friedman, "Regularized Discriminant
Analysis", 1989). Spark aggregates the moments of all labelled rows, so only fixed-size sums are
collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from backthen.functions.columns import column
from backthen.llm.measurements import measure_text
from backthen.llm.runtime import prepare_workers
from backthen.llm.words import to_numpy
from backthen.stores.scratch import materialize

# (numerator, denominator) pairs for all features except document length and mean word length.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_sentence_ends", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_stutters", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_FEATURES = len(_RATIO_FEATURES) + 2
_MIN_VARIANCE = 1e-4


def build_features(stats: pa.StructArray) -> np.ndarray:
    """Build one feature row per text: log sizes and variance-stabilised (arcsine) ratios."""

    def counts(name: str) -> np.ndarray:
        return to_numpy(stats.field(name)).astype(np.float64)

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts(numerator) / np.maximum(counts(denominator), 1)

    log_sizes = [np.log1p(counts("n_words")), np.log1p(ratio("word_chars", "n_words"))]
    return np.column_stack(
        log_sizes + [np.arcsin(np.sqrt(ratio(*fields))) for fields in _RATIO_FEATURES]
    )


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian; `whitener` is the precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian by factorising `covariance`, which must be positive definite."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return `log(prior * density)`, up to a constant shared by all classes."""
        whitened = np.einsum("nj,ij->ni", features - self.mean, self.whitener)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class DiscriminantModel:
    """Binary classifier with fitted Gaussians for label 0 (`poor`) and label 1 (`good`)."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row from `build_features`."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, stats: Column) -> Column:
        """Compute `probability` for a column of document statistics."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.probability(build_features(batch)))

        return arrow_udf(score_batch, "double")(stats)


def measure_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Materialize `(doc_id, measured)` per row so fitting and scoring need not rescan the text.

    Null and empty texts have all-zero statistics and are scored normally. Null ids and duplicate
    rows are preserved, and other columns are dropped.
    """
    stats_df = docs.select(
        column(id).alias("doc_id"), measure_text(docs, text).alias("measured")
    )
    return materialize(stats_df, "measured")


def fit_discriminant(
    stats_df: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> DiscriminantModel:
    """Fit the model on `measure_documents` output joined to binary `(doc_id, label)` rows.

    `pooling` is the weight of the pooled covariance in each class covariance. `shrinkage` is the
    weight of the diagonal of overall variances and must be positive. Labels are deduplicated, and a
    document with both labels contributes to both classes. Null ids and labels other than 0 or 1 are
    ignored. If a class has no examples, every text is scored with the smoothed prior of label 1.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    prepare_workers(stats_df.sparkSession)
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    examples = stats_df.join(valid_labels.distinct(), "doc_id").select(
        "label", "measured"
    )
    partial_moments = examples.mapInArrow(_compute_moments, "cell long, total double")
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for cell, total in partial_moments.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[cell] = total
    return DiscriminantModel(*_fit_class_gaussians(moments, pooling, shrinkage))


def filter_by_quality_score(
    docs: DataFrame, model: DiscriminantModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return rows scoring at least `threshold`, with all columns unchanged and no shuffle."""
    return docs.filter(model.score(measure_text(docs, text)) >= threshold)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum outer products of `(1, features)` to get each class's count, sums and second moments."""
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), build_features(batch["measured"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[to_numpy(batch["label"]) == label]
            moments[label] += class_rows.T @ class_rows
    cells = np.flatnonzero(moments)
    yield pa.record_batch({"cell": cells, "total": moments.ravel()[cells]})


def _fit_class_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> Sequence[Gaussian]:
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return [
            Gaussian.of(np.zeros(N_FEATURES), np.eye(N_FEATURES), prior)
            for prior in priors
        ]
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    overall_cov = _mean_and_covariance(moments.sum(axis=0))[1]
    target = np.diag(np.maximum(np.diag(overall_cov), _MIN_VARIANCE))
    blended = [
        (1 - pooling) * covariance + pooling * pooled_cov for covariance in covariances
    ]
    shrunk = [
        (1 - shrinkage) * covariance + shrinkage * target for covariance in blended
    ]
    return list(map(Gaussian.of, means, shrunk, priors))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
