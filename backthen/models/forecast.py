"""Forecast a slowly growing measurement."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    exp,
    greatest,
    least,
    lit,
    max_by,
    stddev_pop,
    when,
)

from backthen.functions.time import DAYS_PER_YEAR
from backthen.history import select_versions
from backthen.models.cuts import expand_by_cutoffs
from backthen.operators.skew import Workload
from backthen.stores.scratch import materialize

log = logging.getLogger(__name__)

# Time constant, in years, for the exponential decay of measurement weights.
_MEMORY_YEARS = 1.0
# Cap on a measurement's age in years; also applies to placeholder dates.
_OLDEST_YEARS = 6.0
# Shrinkage constant: the time spread, in weighted years squared, at which a trend has half weight.
_TREND_EVIDENCE = 0.5


def forecast(
    history: DataFrame, cut: date, horizon_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Predict each entity's last measurement within the horizon using data as of `cut`.

    Returns `(id, last, target_t, actual, predicted)`. A linear model, trained on all prior
    horizons in the history, combines an entity's recent trend with the typical growth at its
    level. If there are no training examples, the last value is carried forward.
    """
    measured = select_versions(history).filter("value IS NOT NULL")
    summarise = partial(_build_examples, cut=cut, horizon_days=horizon_days)
    examples = materialize(
        Workload.of([measured]).per_entity(measured, summarise), "examples"
    )
    train_df = examples.filter(F.col("cut") < cut)
    test_df = examples.filter(F.col("cut") == cut)
    train_df = train_df.withColumn("label", F.col("actual") - F.col("last"))
    level_mean, level_stddev, min_change, max_change = train_df.agg(
        avg("level"), stddev_pop("level"), F.min("label"), F.max("label")
    ).first()
    if level_mean is None:
        log.warning("No measurements before %s to learn growth from", cut)
        change = lit(0.0)
    else:
        features = _build_features(
            (F.col("level") - level_mean) / (level_stddev or 1.0)
        )
        labelled_df = train_df.select(features, "label")
        model = LinearRegression(solver="normal", regParam=0.001).fit(labelled_df)
        test_df = model.transform(test_df.select("*", features))
        # Polynomials extrapolate poorly, so clip the change to the range seen in training.
        change = greatest(least("prediction", lit(max_change)), lit(min_change))
    predicted = (F.col("last") + change).alias("predicted")
    return test_df.select("id", "last", "target_t", "actual", predicted)


def forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of the last-value baseline."""
    errors = forecasts.selectExpr(
        "avg(abs(predicted - actual)) AS model", "avg(abs(last - actual)) AS last_value"
    )
    return errors.first().asDict()


def _build_examples(measured: DataFrame, cut: date, horizon_days: int) -> DataFrame:
    """Return one row per entity and cutoff: a weighted linear fit of past values, and the target."""
    daily_means = measured.groupBy("id", "t").agg(avg("value").alias("y"))

    is_known, y = F.col("ahead") <= 0, F.col("y")
    x = greatest(F.col("ahead") / DAYS_PER_YEAR, lit(-_OLDEST_YEARS))
    weight = when(is_known, exp(x / _MEMORY_YEARS))

    def mean(col: Column) -> Column:
        return F.sum(weight * col) / F.sum(weight)

    ss_xx = F.sum(weight) * (mean(x * x) - mean(x) * mean(x))
    ss_xy = F.sum(weight) * (mean(x * y) - mean(x) * mean(y))
    return (
        expand_by_cutoffs(daily_means, cut, horizon_days)
        .groupBy("id", "cut")
        .agg(
            max_by(y, when(is_known, F.col("t"))).alias("last"),
            F.max(when(~is_known, F.col("t"))).alias("target_t"),
            max_by(y, when(~is_known, F.col("t"))).alias("actual"),
            mean(y).alias("level"),
            (ss_xy / (ss_xx + _TREND_EVIDENCE)).alias("trend"),
            (_TREND_EVIDENCE / (ss_xx + _TREND_EVIDENCE)).alias("doubt"),
            (F.max(x) - mean(x)).alias("years"),
        )
        .filter("last IS NOT NULL AND actual IS NOT NULL")
    )


def _build_features(level: Column) -> Column:
    """Build features to predict the change since the last value; `level` must be standardised."""
    years = F.col("years")
    trend = F.col("trend")
    shrinkage = F.col("doubt")
    base_terms = [
        years,
        years * years,
        years * shrinkage,
        years * trend,
        years * trend * shrinkage,
    ]
    terms = [term * level**power for term in base_terms for power in range(3)]
    return array_to_vector(array(F.col("level") - F.col("last"), *terms)).alias(
        "features"
    )
