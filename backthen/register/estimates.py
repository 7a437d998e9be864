"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from backthen.functions.columns import union_all
from backthen.history import stack
from backthen.operators import sketches
from backthen.operators.sampling import sample_entities
from backthen.register.tables import Register, to_register_columns, named


def approx_distinct_surnames(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct students and surnames on each reporting date."""
    register = Register(spark, folder)
    estimates = sketches.distinct_counts(
        register.history("stud_fam"), register.calendar()
    )
    return estimates.toDF("as_of", "est_students", "est_surnames")


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th height percentiles as of each reporting date."""
    register = Register(spark, folder)
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    heights = register.history("stud_rost")
    return to_register_columns(
        sketches.quantiles(heights, register.calendar(), probabilities)
    )


def approx_hot_entities(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys: placeholder ids that skew a history, the change feed or the requests."""
    register = Register(spark, folder)
    heavy_hitters = (
        named(
            name,
            sketches.find_heavy_hitters(
                register.table(name).selectExpr("id_stud AS id"), share
            ),
        )
        for name in ("stud_fam", "stud_rost", "stud_changes", "asof_requests")
    )
    return to_register_columns(union_all(heavy_hitters))


def history_sample_entities(
    spark: SparkSession, folder: str, fraction: float = 0.1
) -> DataFrame:
    """Sample a fraction of the students, keeping their full surname and height histories."""
    histories = Register(spark, folder).histories("stud_fam", "stud_rost")
    return to_register_columns(
        stack([sample_entities(history, fraction) for history in histories])
    )
