"""Forecast job: fit, save and check the model of hourly call volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.operators.forecast import compare_forecast, fit_volume_model, hourly_volume
from cdrlake.sources.sinks import write_json, write_parquet
from cdrlake.sources.staging import stored


def forecast_volume(cdr: DataFrame, cutoff: dt.datetime, out: str, weeks: int = 4) -> DataFrame:
    """Forecast the week after ``cutoff`` and return it beside the true volumes.

    Writes ``<out>/model`` (expected calls by hour of the week),
    ``<out>/forecast`` and ``<out>/errors``: the sums of absolute errors of the
    forecast and of last week's volumes taken as one.
    """
    spark = cdr.sparkSession
    volume = stored(hourly_volume(cdr, cutoff, weeks), "hourly-volume")
    model = spark.read.parquet(write_parquet(fit_volume_model(volume), f"{out}/model", single_file=True))
    forecast = spark.read.parquet(write_parquet(compare_forecast(model, volume, cutoff), f"{out}/forecast", single_file=True))
    write_json(forecast.agg(*(F.sum(F.abs(F.col(name) - F.col("actual_calls"))).alias(error) for name, error in (
        ("forecast_calls", "forecast_error"), ("plain_calls", "plain_error")))), f"{out}/errors")
    return forecast.drop("plain_calls")
