"""Next-hour forecast of each product's views.

The forecast is an hour-of-day seasonal baseline plus an autoregressive term on recent residuals,
which captures effects such as promotions. The lag coefficients are fitted by least squares.

Hours are counted from the Unix epoch. A product has at most one row per hour, whatever its traffic.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
)

from shelfpulse.functions.columns import coalesce_zero, sum_if
from shelfpulse.functions.times import HOURS_PER_DAY, from_epoch_hours
from shelfpulse.operators.movement import count_views_by_epoch_hour
from shelfpulse.scratch import materialize

LAGS = (1, 2)

# Above this many views, a product's own daily seasonality outweighs the shop-wide prior.
_SEASONAL_PRIOR_VIEWS = 100


def forecast_current_hour(views: DataFrame) -> DataFrame:
    """Return each known product's views so far and predicted total for the log's latest hour."""
    hourly, complete_hours = _get_complete_hours(views)
    predictions = _predict(
        hourly, complete_hours, range(complete_hours.stop, complete_hours.stop + 1)
    )
    return predictions.withColumnRenamed("actual_views", "views_so_far")


def backtest(views: DataFrame, test_hours: int = HOURS_PER_DAY) -> DataFrame:
    """Return actual and predicted views per known product for the last ``test_hours`` full hours.

    The model is fitted on the hours before them, and each prediction uses only earlier hours.
    """
    hourly, complete_hours = _get_complete_hours(views)
    cutoff = complete_hours.stop - test_hours
    return _predict(
        hourly, range(complete_hours.start, cutoff), range(cutoff, complete_hours.stop)
    )


def fit_seasonal_baseline(hourly: DataFrame, hours: range) -> DataFrame:
    """Return product_id and rhythm, its expected views by hour of day, fitted over ``hours``."""
    hours_of_day = range(HOURS_PER_DAY)
    hourly = hourly.withColumn("clock", pmod("hour", lit(HOURS_PER_DAY)))
    hour_totals = dict(hourly.groupBy("clock").sum("views").collect())
    total_views = max(sum(hour_totals.values()), 1)
    prior = lit(
        [
            _SEASONAL_PRIOR_VIEWS * hour_totals.get(hour, 0) / total_views
            for hour in hours_of_day
        ]
    )
    day_counts = lit(
        [
            len(hours[(hour - hours.start) % HOURS_PER_DAY :: HOURS_PER_DAY])
            for hour in hours_of_day
        ]
    )

    def estimate_views(observed: Column, hour: Column) -> Column:
        share = (observed + get(prior, hour)) / (col("views") + _SEASONAL_PRIOR_VIEWS)
        return share * col("views") / greatest(get(day_counts, hour), lit(1))

    views_by_hour = array(
        *(sum_if(f"clock = {hour}", "views") for hour in hours_of_day)
    )
    return (
        hourly.groupBy("product_id")
        .agg(F.sum("views").alias("views"), views_by_hour.alias("by_clock"))
        .select("product_id", transform("by_clock", estimate_views).alias("rhythm"))
    )


def fit_lag_coefficients(
    hourly: DataFrame, baseline: DataFrame, hours: range
) -> dict[int, float]:
    """Fit an autoregressive coefficient for each lag of the baseline residuals.

    Only hours that follow an hour with views are used, so sparse products need no zero-filled
    rows. Spark aggregates the normal equations; the driver solves a system with one row per lag.
    """
    window = Window.partitionBy("product_id").orderBy("hour")
    next_hour_lags = {
        f"views_{lag}": coalesce_zero(
            F.sum("views").over(window.rangeBetween(1 - lag, 1 - lag))
        )
        for lag in (0, *LAGS)
    }
    sums = (
        hourly.withColumns(next_hour_lags)
        .withColumn("hour", col("hour") + 1)
        .filter(col("hour").between(hours.start + max(LAGS), hours.stop - 1))
        .join(baseline, "product_id")
        .agg(
            *(
                F.sum(_residual(row) * _residual(lag))
                for row in LAGS
                for lag in (0, *LAGS)
            )
        )
        .first()
    )
    system = np.array([value or 0.0 for value in sums]).reshape(len(LAGS), -1)
    coefficients = np.linalg.lstsq(system[:, 1:], system[:, 0], rcond=None)[0]
    return dict(zip(LAGS, coefficients.tolist()))


def _get_complete_hours(views: DataFrame) -> tuple[DataFrame, range]:
    """Return the hourly counts and the log's hour range, excluding the latest, incomplete hour."""
    hourly = materialize(count_views_by_epoch_hour(views))
    min_hour, max_hour = hourly.agg(F.min("hour"), F.max("hour")).first()
    return hourly, range(min_hour or 0, max_hour or 0)


def _predict(hourly: DataFrame, train_hours: range, target_hours: range) -> DataFrame:
    hour = col("hour")
    training = hourly.filter(hour < train_hours.stop)
    baseline = materialize(fit_seasonal_baseline(training, train_hours))
    coefficients = fit_lag_coefficients(training, baseline, train_hours)
    ar_term = sum(coef * _residual(lag) for lag, coef in coefficients.items())

    # Join at one row per product, and only then explode by hour.
    recent = (
        hourly.filter(hour >= target_hours.start - max(LAGS))
        .groupBy("product_id")
        .agg(map_from_entries(collect_list(struct(hour, "views"))).alias("recent"))
    )
    lag_cols = {
        f"views_{n}": coalesce_zero(try_element_at("recent", hour - n))
        for n in (0, *LAGS)
    }
    return (
        baseline.join(recent, "product_id", "left")
        .withColumn(
            "hour",
            explode(sequence(lit(target_hours.start), lit(target_hours.stop - 1))),
        )
        .withColumns(lag_cols)
        .select(
            from_epoch_hours(hour).alias("window_start"),
            "product_id",
            col("views_0").alias("actual_views"),
            greatest(expr(_baseline_sql(0)) + ar_term, lit(0.0)).alias(
                "predicted_views"
            ),
        )
    )


def _baseline_sql(lag: int) -> str:
    return f"rhythm[pmod(hour - {lag}, {HOURS_PER_DAY})]"


def _residual(lag: int) -> Column:
    return expr(f"views_{lag} - {_baseline_sql(lag)}")
