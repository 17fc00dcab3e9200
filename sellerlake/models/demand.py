"""Month-ahead forecast of daily demand per channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sellerlake.reports.dimensions import is_campaign_day
from sellerlake.reports.orders import aggregate_sales
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

# The full history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 120
# Ridge shrinkage: the trend slope is halved when the history's dates have this weighted standard deviation.
TREND_SPREAD_DAYS = 15


def daily_demand_forecast(
    spark: SparkSession, landing_dir: str, month: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """Forecast each channel's daily units in ``month`` from earlier days, alongside the actuals."""
    demand_df = checkpoint(
        aggregate_sales(
            Landing(spark, landing_dir),
            "channel",
            F.to_date("created_at").alias("date"),
        )
    )
    daily_df = (
        demand_df.filter(F.col("date") < month)
        .groupBy("channel")
        .agg(
            F.explode(F.sequence(F.min("date"), F.last_day(F.lit(month)))).alias("date")
        )
        .join(demand_df, ["channel", "date"], "left")
        .fillna(0, ["units"])
    )
    return forecast_daily_units(daily_df, month).selectExpr(
        "channel", "date", "units AS actual_units", "forecast_units"
    )


def forecast_daily_units(days: DataFrame, start: dt.date) -> DataFrame:
    """Return the rows from ``start`` onwards, with ``forecast_units`` = trend x weekday x campaign factor.

    ``days`` must have ``units`` for every channel and date, so a window contains one row per calendar day.
    """
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", F.weekday("date"))
    is_past = F.col("date") < start
    is_campaign = is_campaign_day(F.col("date"))
    day_offset = F.datediff("date", F.lit(start)).cast("double")
    weight = F.pow(2, day_offset / HALF_LIFE_DAYS)

    def weighted_mean(value: Column, window: WindowSpec = channel_window) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(window),
            F.sum(F.when(value.isNotNull(), weight)).over(window),
        )

    non_campaign_units = F.when(is_past & ~is_campaign, F.col("units"))
    weekday_factor = F.try_divide(
        weighted_mean(non_campaign_units, weekday_window),
        weighted_mean(non_campaign_units),
    )

    level = F.try_divide(non_campaign_units, "weekday_factor")
    time = F.when(level.isNotNull(), day_offset)
    slope = (
        weighted_mean(time * level) - weighted_mean(time) * weighted_mean(level)
    ) / (weighted_mean(time * time) - weighted_mean(time) ** 2 + TREND_SPREAD_DAYS**2)
    trend = weighted_mean(level) + slope * (day_offset - weighted_mean(time))

    def past_campaign_mean(col_name: str) -> Column:
        return weighted_mean(F.when(is_past & is_campaign, F.col(col_name)))

    campaign_factor = F.when(
        is_campaign,
        F.try_divide(past_campaign_mean("units"), past_campaign_mean("baseline")),
    )
    forecast = F.col("baseline") * F.coalesce(campaign_factor, F.lit(1.0))
    return (
        days.withColumn("weekday_factor", F.coalesce(weekday_factor, F.lit(1.0)))
        .withColumn("baseline", F.greatest(trend * F.col("weekday_factor"), F.lit(0.0)))
        .withColumn("forecast_units", F.greatest(forecast, F.lit(0.0)))
        .filter(~is_past)
    )
