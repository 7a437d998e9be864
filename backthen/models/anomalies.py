"""Anomaly scoring to detect recording errors in measurements.

Growth and noise are estimated with quantiles, so errors in the data don't bias the baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    count,
    explode,
    expm1,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    shiftright,
    sort_array,
    sqrt,
    try_element_at,
    var_pop,
    when,
)

from backthen.functions.columns import any_of
from backthen.functions.time import years_between
from backthen.history import get_attribute_name, require_dates, select_versions
from backthen.operators.skew import Workload
from backthen.operators.versions import entity_window
from backthen.stores.scratch import materialize

# Number of equal-width bands in the plausible range; growth is estimated per band.
_BANDS = 20
# Lag offsets and column names of the three neighbouring dates on each side used to score a date.
_WITNESSES = {
    offset: (f"years{n}", f"level{n}") for n, offset in enumerate((3, 2, 1, -1, -2, -3))
}
# Minimum gap, in years, for two measurements to give a meaningful growth rate.
_RATE_SPAN = 0.5
# Maximum number of years over which growth is extrapolated.
_REACH = 3
# Shrinkage constant: the dispersion of an entity observed on n dates has weight n / (n + this).
_SCATTER_EVIDENCE = 20
# The 90th percentile of absolute error for Gaussian noise, in standard deviations.
_NINTH_DECILE_SIGMAS = 1.645
# Scale factors that indicate a value was recorded in the wrong unit.
_UNIT_FACTORS = (10, 0.1, 0.01)


@dataclass(frozen=True)
class _GrowthModel:
    """Median annual growth per level band, and the tolerance for an entity's deviation from it."""

    band_width: float
    rate_by_band: dict[int, float]
    leeway: float
    typical_level: float | None


def score_anomalies(
    history: DataFrame, plausible_range: tuple[float, float], threshold: float = 6.0
) -> DataFrame:
    """Score each valid row by its deviation from the value the entity's other dates predict.

    Returns `(id, t, attribute, expected, score, verdict, valid_to)`. `expected` is estimated from
    the entity's neighbouring measurements and the typical growth at their level, falling back to
    the global median if there are none. `score` is the absolute residual in estimated standard
    deviations. `valid_to` is the end of the period in which the row appears in snapshots.

    The verdict is 'missing' for a null, 'normal' for a plausible value scoring below the
    threshold, and otherwise 'placeholder' (not positive), 'wrong_unit' or 'outlier'.
    """
    require_dates(history)
    versions = select_versions(history)
    valid_value = when(
        F.col("value").between(*plausible_range), F.col("value").cast("double")
    )

    def compute_daily_stats(rows: DataFrame) -> DataFrame:
        levels = rows.groupBy("id", "t").agg(
            avg(valid_value).alias("level"), var_pop(valid_value).alias("variance")
        )
        return _with_dispersion(_with_neighbouring_levels(levels))

    days = materialize(
        Workload.of([versions]).per_entity(versions, compute_daily_stats), "days"
    )
    growth_model = _fit_growth_model(
        days, (plausible_range[1] - plausible_range[0]) / _BANDS
    )
    estimates = materialize(_with_expected_value(days, growth_model), "expectations")
    # Floor the noise at 0.5: values recorded in whole units are only accurate to half a unit.
    base_noise = greatest(
        _map_lookup(_estimate_noise_stddev(estimates), F.col("remoteness")), lit(0.5)
    )
    noise = base_noise + F.col("scatter_weight") * greatest(
        F.col("scatter") - base_noise, lit(0.0)
    )

    value = F.col("value")
    expected = F.col("expected")
    tolerance = threshold * F.col("noise")
    unit_matches = (
        F.abs(value - expected * scale) <= tolerance * scale + 1
        for scale in _UNIT_FACTORS
    )
    verdict = (
        when(value.isNull(), "missing")
        .when(valid_value.isNotNull() & (F.abs(value - expected) < tolerance), "normal")
        .when(value <= 0, "placeholder")
        .when(any_of(unit_matches), "wrong_unit")
        .otherwise("outlier")
    )
    return versions.join(estimates.withColumn("noise", noise), ["id", "t"]).select(
        "id",
        "t",
        value.alias(get_attribute_name(history)),
        "expected",
        (F.abs(value - expected) / F.col("noise")).alias("score"),
        verdict.alias("verdict"),
        "valid_to",
    )


def _with_neighbouring_levels(levels: DataFrame) -> DataFrame:
    """Add `valid_to`, plus each neighbouring date's level and the years since it, or nulls."""
    columns = {"valid_to": lead("t").over(entity_window())}
    for offset, (years, level) in _WITNESSES.items():
        gap = years_between(lag("t", offset).over(entity_window()), "t")
        columns[level] = lag("level", offset).over(entity_window())
        columns[years] = when(
            columns[level].isNotNull(), greatest(least(gap, lit(_REACH)), lit(-_REACH))
        )
    return levels.withColumns(columns)


def _with_dispersion(days: DataFrame) -> DataFrame:
    """Add each entity's short-term dispersion (`scatter`) and its shrinkage weight.

    A catch-all id is shared by many people. Without this adjustment, nearly all its rows would be
    flagged, masking real errors. The geometric mean keeps a few errors from inflating the estimate.
    """
    years, previous_level = map(F.col, _WITNESSES[1])
    variance = F.col("variance") + (F.col("level") - previous_level) ** 2 / 2
    log_variance = when(years <= 1 / 12, log1p(variance))
    window = entity_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dispersion = sqrt(expm1(avg(log_variance).over(window)))
    n_dates = count(log_variance).over(window)
    weight = n_dates / (n_dates + _SCATTER_EVIDENCE)
    return days.withColumns({"scatter": dispersion, "scatter_weight": weight}).drop(
        "variance"
    )


def _fit_growth_model(days: DataFrame, band_width: float) -> _GrowthModel:
    """Fit growth rates from all (date, neighbour) pairs. Collects one row per band."""
    neighbours = (
        expr(f"struct({x} AS years, {y} AS earlier)") for x, y in _WITNESSES.values()
    )
    rates = (
        days.filter("level IS NOT NULL")
        .select("level", inline(array(*neighbours)))
        .filter((F.col("years") >= _RATE_SPAN) & (F.col("years") < _REACH))
        .selectExpr(
            "(earlier + level) / 2 AS midway", "(level - earlier) / years AS rate"
        )
    )
    bands = rates.groupBy(floor(F.col("midway") / band_width))
    return _GrowthModel(
        band_width,
        rate_by_band=dict(bands.agg(percentile_approx("rate", 0.5)).collect()),
        leeway=rates.agg(percentile_approx(F.abs("rate"), 0.9)).first()[0] or 0.0,
        typical_level=days.agg(percentile_approx("level", 0.5)).first()[0],
    )


def _with_expected_value(days: DataFrame, model: _GrowthModel) -> DataFrame:
    """Replace the neighbour columns with `expected`, from a robust linear fit, and `remoteness`.

    The slope is the median over pairs of neighbours, as in the Theil-Sen estimator.
    `remoteness` is the number of whole years to the nearest neighbour, or -1 if there is none.
    """
    neighbours = [(F.col(years), F.col(level)) for years, level in _WITNESSES.values()]
    band = floor(coalesce(*(level for _, level in neighbours)) / model.band_width)
    slopes = [
        _regularized_slope(y2 - y1, x1 - x2, model.leeway)
        for (x1, y1), (x2, y2) in [
            *pairwise(neighbours),
            *zip(neighbours, neighbours[2:]),
        ]
    ]
    estimates = [level + F.col("rate") * years for years, level in neighbours]
    days = days.withColumn(
        "usual", coalesce(_map_lookup(model.rate_by_band, band), lit(0.0))
    )
    days = _with_median(days, "rate", [*slopes, F.col("usual")])
    days = _with_median(days, "expected", estimates)
    min_gap_years = floor(least(*(F.abs(years) for years, _ in neighbours)))
    return days.select(
        "id",
        "t",
        "level",
        "valid_to",
        "scatter",
        "scatter_weight",
        coalesce("expected", lit(model.typical_level)).alias("expected"),
        coalesce(min_gap_years, lit(-1)).alias("remoteness"),
    )


def _regularized_slope(delta: Column, years: Column, leeway: float) -> Column:
    """Return a pair's annual growth rate, shrunk towards `usual` more strongly for shorter gaps.

    Returns null if the deviation exceeds `leeway`, as one of the measurements is probably an error.
    """
    deviation = (
        (delta - F.col("usual") * years) * years / (years * years + _RATE_SPAN**2)
    )
    return when(F.abs(deviation) <= leeway, F.col("usual") + deviation)


def _with_median(rows: DataFrame, name: str, columns: Sequence[Column]) -> DataFrame:
    """Add the row-wise median of `columns`, ignoring nulls.

    Higher-order array functions such as `filter` don't support codegen, so nulls are kept in the
    array as NaN. NaN sorts last, and the first one marks the end of the values.
    Exploding the single-element array starts a new generated method. Otherwise the method for the
    expected value is too large for the JVM to JIT-compile and runs several times slower.
    """
    sentinel = lit(float("nan"))
    sorted_values = sort_array(
        array(*(coalesce(col, sentinel) for col in columns), sentinel)
    )
    low, high = (get("_sorted", shiftright(F.col("_filled") - n, 1)) for n in (1, 0))
    return (
        rows.withColumn("_sorted", sorted_values)
        .withColumn("_filled", array_position("_sorted", sentinel).cast("int") - 1)
        .withColumn(name, explode(array((low + high) / 2)))
    )


def _estimate_noise_stddev(df: DataFrame) -> dict[int, float]:
    """Estimate the residual standard deviation of non-anomalous measurements by `remoteness`."""
    errors = df.select(
        "remoteness", F.abs(F.col("level") - F.col("expected")).alias("error")
    )
    sigma = percentile_approx("error", 0.9) / _NINTH_DECILE_SIGMAS
    return dict(errors.dropna().groupBy("remoteness").agg(sigma).collect())


def _map_lookup(mapping: dict[int, float], key: Column) -> Column:
    keys = lit(list(mapping)).cast("array<bigint>")
    values = lit(list(mapping.values())).cast("array<double>")
    return try_element_at(map_from_arrays(keys, values), key)
