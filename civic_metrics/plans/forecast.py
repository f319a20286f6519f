"""Trend forecasts of the published measures, for target setting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import quarter_label_ordinal

# Quarters forecast beyond each measure's last observed quarter.
DEFAULT_HORIZON = 4
# Fewer quarters than a year's say nothing about a trend.
TREND_POINTS = 4


def measure_forecast(table: DataFrame, horizon: int = DEFAULT_HORIZON, as_of: dt.date | None = None) -> DataFrame:
    """Least-squares linear trend of each index's quarterly values, extended ``horizon`` quarters.

    Quarters that had not ended by ``as_of`` are incomplete and do not count. An index with fewer
    than ``TREND_POINTS`` quarters has no trend yet: its mean is the forecast. Fitted per index from
    the regression aggregates. Columns: ``index, yearqtr, forecast, points, slope``.
    """
    points = table.where(F.col("yearqtr").isNotNull() & F.col("value").isNotNull()).select(
        "index", quarter_label_ordinal("yearqtr").cast("double").alias("q"),
        F.col("value").cast("double").alias("v"))
    if as_of is not None:
        after = as_of + dt.timedelta(days=1)  # in the first quarter that may be incomplete
        points = points.where(F.col("q") < after.year * 4 + (after.month - 1) // 3)
    fit = points.groupBy("index").agg(
        F.count(F.lit(1)).alias("points"), F.max("q").alias("last_q"),
        F.when(F.count(F.lit(1)) >= TREND_POINTS, F.regr_slope("v", "q")).otherwise(F.lit(0.0)).alias("slope"),
        F.avg("q").alias("mean_q"), F.avg("v").alias("mean_v"))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    q = (F.col("last_q") + F.col("step")).cast("int")
    label = F.concat((q / 4).cast("int").cast("string"), F.lit(" Q"), (q % 4 + 1).cast("string"))
    forecast = F.col("mean_v") + F.col("slope") * (q - F.col("mean_q"))
    return ahead.select("index", label.alias("yearqtr"), forecast.alias("forecast"), "points",
                        "slope")
