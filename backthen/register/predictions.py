"""Machine learning models trained on register data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from backthen.models.anomalies import score_anomalies
from backthen.models.forecast import forecast, forecast_errors
from backthen.models.paths import cluster_paths, build_term_paths
from backthen.models.risk import evaluate_risk_auc, predict_state_risk
from backthen.register.tables import (
    FIRST_DAY,
    LAST_DAY,
    PLAUSIBLE_HEIGHT,
    YEAR_END_2022,
    Register,
    to_register_columns,
)

log = logging.getLogger(__name__)

STUDYING = ("enrolled", "probation", "leave")
STATUSES = (*STUDYING, "withdrawn", "graduated")


def height_forecast(
    spark: SparkSession, folder: str, cut: date = YEAR_END_2022
) -> DataFrame:
    """Predict each student's last height in the year after the cutoff date, and log the MAE."""
    forecasts = forecast(Register(spark, folder).plausible_heights(), cut)
    log.info(
        "Mean absolute error of the height forecast: %s", forecast_errors(forecasts)
    )
    return forecasts.toDF(
        "id_stud", "last_rost", "target_dat", "actual_rost", "predicted_rost"
    )


def withdrawal_risk(
    spark: SparkSession, folder: str, d: date = YEAR_END_2022
) -> DataFrame:
    """Predict each student's risk of withdrawing within a year of `d`, and log the ROC AUC."""
    risks = predict_state_risk(
        Register(spark, folder).history("stud_status"), d, STUDYING, "withdrawn"
    )
    log.info(
        "Area under the ROC curve: %s", evaluate_risk_auc(risks, ("probation", "leave"))
    )
    return risks.selectExpr("id AS id_stud", "happened AS withdrew", "risk")


def height_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each height to detect data entry errors that mask valid values in snapshots."""
    heights = Register(spark, folder).history("stud_rost")
    return to_register_columns(score_anomalies(heights, PLAUSIBLE_HEIGHT))


def status_path_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Cluster students by their sequence of statuses, one per half-year term from their start."""
    statuses = Register(spark, folder).history("stud_status")
    normalized = statuses.selectExpr("id", "t", "lower(trim(status)) AS status")
    paths = build_term_paths(normalized, STATUSES, FIRST_DAY, LAST_DAY, term_days=183)
    return to_register_columns(cluster_paths(paths, STATUSES, k))
