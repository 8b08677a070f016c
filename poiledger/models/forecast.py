"""Forecast daily POI changes per postal zone as the product of a zone level, weekly seasonality and trend.

Seasonality and trend are shared by all zones, since a single zone's daily counts are too noisy to fit
them. All estimates use medians to be robust to outliers such as mass edits.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.reports.activity import daily_changes
from poiledger.workspace import checkpoint_dataframe

DAYS_PER_WEEK = 7


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2024, 9, 1),
    train_to: date = date(2024, 11, 16),
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily POI changes for each postal zone after ``train_to``.

    Used to plan pipeline runs and manual review. A zone is the first digit of a postcode, and dates
    are in UTC.
    """
    daily_counts = daily_changes(MapArchive(spark, data_dir), 1, "postal_zone")
    return forecast_daily_changes(daily_counts, train_from, train_to, horizon_days)


def forecast_daily_changes(
    daily_counts: DataFrame, train_from: date, train_to: date, horizon_days: int
) -> DataFrame:
    """Return ``actual`` and ``forecast`` values of ``changes`` per ``postal_zone`` and ``edit_day``."""
    training_days = (train_to - train_from).days + 1
    if training_days < 2 * DAYS_PER_WEEK:
        raise ValueError("A weekly rhythm and a trend take at least two weeks to learn")
    daily_counts = checkpoint_dataframe(daily_counts)
    training = daily_counts.where(F.col("edit_day").between(train_from, train_to))

    # Only one total per training day is collected to the driver.
    totals_by_date = dict(training.groupBy("edit_day").sum("changes").collect())
    daily_totals = np.array(
        [
            totals_by_date.get(train_from + timedelta(offset), 0)
            for offset in range(training_days)
        ]
    )
    volume_profile = _global_volume_profile(daily_totals, horizon_days)
    calendar = (
        training.select("postal_zone")
        .distinct()
        .select(
            "postal_zone", F.posexplode(F.lit(volume_profile)).alias("day_no", "shape")
        )
        .withColumn("edit_day", F.date_add(F.lit(train_from), "day_no"))
        .join(daily_counts, ["postal_zone", "edit_day"], "left")
        .withColumn("actual", F.zeroifnull("changes"))
    )
    is_training_day = F.col("day_no") < training_days
    levels = (
        calendar.where(is_training_day)
        .groupBy("postal_zone")
        .agg(F.expr("median(actual / shape) AS level"))
    )
    return (
        calendar.where(~is_training_day)
        .join(levels, "postal_zone")
        .selectExpr("postal_zone", "edit_day", "actual", "level * shape AS forecast")
    )


def _global_volume_profile(daily_totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Return a positive relative volume for each day of the training period and forecast horizon."""
    log_totals = np.log1p(daily_totals)
    # Differencing at whole-week lags cancels the seasonality and leaves only the trend.
    slopes = [
        (log_totals[lag:] - log_totals[:-lag]) / lag
        for lag in range(DAYS_PER_WEEK, len(log_totals), DAYS_PER_WEEK)
    ]
    days = np.arange(len(log_totals) + horizon_days)
    trend = np.median(np.concatenate(slopes)) * days
    detrended = log_totals - trend[: len(log_totals)]
    seasonality = np.array(
        [
            np.median(detrended[weekday::DAYS_PER_WEEK])
            for weekday in range(DAYS_PER_WEEK)
        ]
    )
    return np.exp(trend + seasonality[days % DAYS_PER_WEEK])
