"""Forecast each subscription's hourly count of real messages from its daily seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import DAY, HOUR, floor_to, hour_of_day
from lullwatch.functions.payloads import is_heartbeat
from lullwatch.session import cut_and_measure

HOURS_PER_DAY = DAY // HOUR


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count real messages as ``actual_count`` for each subscription and UTC hour with at least one row."""
    hour = floor_to(F.unix_micros("arrival_ts"), HOUR).alias("hour_start_us")
    is_real = ~is_heartbeat(F.col("payload"))
    return messages.groupBy("subscription_id", hour).agg(
        F.count_if(is_real).alias("actual_count")
    )


def forecast_day(
    counts: DataFrame, history_start_us: int, forecast_start_us: int
) -> DataFrame:
    """Forecast 24 hours from ``forecast_start_us`` for each subscription with real messages since ``history_start_us``.

    Each forecast is the historical mean for that hour of day, shrunk towards the subscription's
    overall mean. Higher day-to-day variance gives stronger shrinkage.
    """
    num_days = max((forecast_start_us - history_start_us) // DAY, 1)
    hour = F.col("hour_start_us")
    count = F.col("actual_count").cast("double")
    mean = F.col("mean")
    seasonal_variation = F.sum(mean**2) - F.sum(mean) ** 2 / HOURS_PER_DAY
    noise = F.sum(F.col("mean_square") - mean**2) / max(num_days - 1, 1)
    seasonal_weight = F.when(
        (seasonal_variation > 0) & (noise > 0),
        seasonal_variation / (seasonal_variation + noise),
    ).otherwise(1.0)
    profiles = (
        counts.filter(
            (history_start_us <= hour) & (hour < forecast_start_us) & (count > 0)
        )
        .groupBy("subscription_id", hour_of_day(hour).alias("hour"))
        .agg(
            (F.sum(count) / num_days).alias("mean"),
            (F.sum(count**2) / num_days).alias("mean_square"),
        )
        .groupBy("subscription_id")
        .agg(
            F.array(
                *(
                    F.sum(F.when(F.col("hour") == h, mean).otherwise(0.0))
                    for h in range(HOURS_PER_DAY)
                )
            ).alias("means"),
            (F.sum(mean) / HOURS_PER_DAY).alias("level"),
            seasonal_weight.alias("trust"),
        )
    )
    return profiles.select("*", F.posexplode("means").alias("hour", "mean")).select(
        "subscription_id",
        (forecast_start_us + F.col("hour") * HOUR).alias("hour_start_us"),
        (F.col("trust") * mean + (1 - F.col("trust")) * F.col("level")).alias(
            "forecast_count"
        ),
    )


def backtest_last_day(messages: DataFrame) -> DataFrame:
    """Forecast the log's last UTC day from the preceding days and join the actual counts."""
    day = floor_to(F.col("hour_start_us"), DAY)
    counts, day_range = cut_and_measure(
        hourly_counts(messages), first=F.min(day), last=F.max(day)
    )
    return (
        forecast_day(counts, day_range["first"] or 0, day_range["last"] or 0)
        .join(counts, ["subscription_id", "hour_start_us"], "left")
        .fillna({"actual_count": 0})
        .select(*counts.columns, "forecast_count")
    )
