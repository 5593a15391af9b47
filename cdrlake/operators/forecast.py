"""Forecast of hourly call volumes from the calls of the weeks before.

The model is a level for each day of the week times a share for each hour of
the day.  These 31 numbers are estimated from far more calls than any single
hour of last week holds, so they carry less noise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.timecols import MICROS_PER_SECOND, epoch_micros, from_epoch_micros, ntz_literal

HOURS = 168


def hourly_volume(cdr: DataFrame, cutoff: dt.datetime, weeks: int) -> DataFrame:
    """Number of calls by ``hour``, counted from ``cutoff``, for ``weeks`` weeks before it and one after."""
    start = F.col("call_start_time")
    around = cdr.where((start >= ntz_literal(cutoff - dt.timedelta(weeks=weeks))) & (start < ntz_literal(cutoff + dt.timedelta(weeks=1))))
    hour = F.floor((epoch_micros(start) - epoch_micros(ntz_literal(cutoff))) / F.lit(3600 * MICROS_PER_SECOND))
    return around.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("calls"))


def fit_volume_model(volume: DataFrame) -> DataFrame:
    """Expected calls for each hour of a week after the cutoff (``hour`` from 0 to 167), from the hours before it.

    Only whole weeks since the first call count; with less than one, that part
    of a week does.  Without any calls before the cutoff, none are expected.
    """
    past = volume.where("hour < 0")
    first = past.agg(F.min("hour")).first()[0] or -HOURS
    weeks = max(-first // HOURS, 1)
    slots = past.where(F.col("hour") >= -weeks * HOURS).groupBy(F.pmod("hour", F.lit(HOURS)).alias("hour")).agg(F.sum("calls").alias("calls"))
    week = volume.sparkSession.range(HOURS).withColumnRenamed("id", "hour").join(slots, "hour", "left").fillna(0, ["calls"])
    day, hour = Window.partitionBy(F.expr("hour div 24")), Window.partitionBy(F.col("hour") % 24)
    total = F.sum("calls").over(Window.partitionBy())  # 168 rows
    return week.select("hour", F.coalesce(F.try_divide(
        F.sum("calls").over(day) * F.sum("calls").over(hour), total * F.lit(float(weeks))), F.lit(0.0)).alias("forecast_calls"))


def compare_forecast(model: DataFrame, volume: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The forecast week with the true volumes and, as the plain forecast, those of a week earlier."""
    last_week = volume.select((F.col("hour") + HOURS).alias("hour"), F.col("calls").alias("plain_calls"))
    return (model.join(volume, "hour", "left").join(last_week, "hour", "left").fillna(0, ["calls", "plain_calls"])
            .select(from_epoch_micros(epoch_micros(ntz_literal(cutoff)) + F.col("hour") * F.lit(3600 * MICROS_PER_SECOND)).alias("hour_start"),
                    "forecast_calls", F.col("calls").alias("actual_calls"), "plain_calls"))
