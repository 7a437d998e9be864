"""Predict whether an entity will transition to a given state within a time horizon."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    bool_or,
    col,
    least,
    lit,
    size,
    when,
)

from backthen.functions.time import DAYS_PER_YEAR, years_between
from backthen.history import select_versions
from backthen.models.cuts import expand_by_cutoffs
from backthen.operators.skew import Workload
from backthen.stores.scratch import materialize

log = logging.getLogger(__name__)

# Cap on durations in years, such as the time since a placeholder date.
_LONGEST_YEARS = 6.0


def predict_state_risk(
    history: DataFrame,
    cut: date,
    risk_states: Sequence[str],
    outcome: str,
    horizon_days: int = DAYS_PER_YEAR,
    max_prior_cutoffs: int | None = 4,
) -> DataFrame:
    """Predict the probability that an entity at risk at `cut` reaches `outcome` within the horizon.

    Returns `(id, states, happened, risk)`, where `states` lists the `risk_states` it is currently
    in. A logistic regression is trained on the last `max_prior_cutoffs` cutoffs (all if `None`),
    whose outcomes are known by `cut`. If there are no training examples, every risk is 0.5.
    """

    def summarise(rows: DataFrame) -> DataFrame:
        return _build_examples(
            expand_by_cutoffs(rows, cut, horizon_days, max_prior_cutoffs),
            risk_states,
            outcome,
        )

    versions = select_versions(history)
    examples = materialize(
        Workload.of([versions]).per_entity(versions, summarise), "examples"
    )
    examples = examples.withColumn("features", array_to_vector(col("features")))
    train_df = examples.filter(col("cut") < cut)
    test_df = examples.filter(col("cut") == cut)
    if train_df.isEmpty():
        log.warning("No states before %s to learn risks from", cut)
        return test_df.select("id", "states", "happened", lit(0.5).alias("risk"))
    labelled_df = train_df.select(
        "features", col("happened").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4).fit(labelled_df)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(test_df).select(
        "id", "states", "happened", risk.alias("risk")
    )


def evaluate_risk_auc(
    predictions: DataFrame, warning_states: Collection[str]
) -> dict[str, float]:
    """Return the ROC AUC of the model and of a baseline that flags entities in a warning state."""
    scored = predictions.select(
        col("happened").cast("double").alias("label"),
        col("risk").alias("model"),
        arrays_overlap("states", lit(list(warning_states)))
        .cast("double")
        .alias("simple"),
    )
    return {
        score: BinaryClassificationEvaluator(
            rawPredictionCol=score, numBins=0
        ).evaluate(scored)
        for score in ("model", "simple")
    }


def _build_examples(
    rows: DataFrame, risk_states: Sequence[str], outcome: str
) -> DataFrame:
    """Return one row per at-risk entity and cutoff. Only `happened` uses data after the cutoff."""
    known_t = when(col("ahead") <= 0, col("t"))

    def last_seen_date(state: str) -> Column:
        return F.max(when(col("value") == state, known_t))

    def years_since(day: Column) -> Column:
        return least(years_between(day, "cut"), lit(_LONGEST_YEARS))

    is_current = {
        state: last_seen_date(state) == F.max(known_t) for state in risk_states
    }
    tenure = years_since(F.min(known_t))
    features = [
        *(flag.eqNullSafe(True) for flag in is_current.values()),
        *(last_seen_date(state).isNotNull() for state in (*risk_states, outcome)),
        tenure,
        tenure * tenure,
        years_since(F.max(known_t)),
    ]
    states = array_compact(
        array(*(when(flag, state) for state, flag in is_current.items()))
    )
    return (
        rows.groupBy("id", "cut")
        .agg(
            states.alias("states"),
            array(*(feature.cast("double") for feature in features)).alias("features"),
            bool_or((col("ahead") > 0) & col("value").eqNullSafe(outcome)).alias(
                "happened"
            ),
        )
        .filter(size("states") > 0)
    )
