"""Forecast of next month's active authors, learned from each community's earlier months.

Several simple predictors (last month, averages over up to a year, and blends) compete.
For every forecast month, and for communities of about one size, the predictor whose
forecasts for the twelve months before were closest is used. A forecast sees nothing of
its own month or later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import add_months_to_key, month_index

#: Months averaged by the predictors; the first alone repeats last month's figure.
SPANS = (1, 2, 3, 6, 12)
#: Share of last month's figure when it is blended with a longer average.
BLENDS = (0.3, 0.6)
#: Months of earlier forecasts that a predictor is judged by.
JUDGED = 12


def _predictors(count: str) -> Column:
    """Every predictor's forecast for a row's month, from the rows of the months before."""
    def average(span: int) -> Column:
        before = Window.partitionBy("subreddit_id").orderBy("month").rangeBetween(-span, -1)
        return F.coalesce(F.sum(count).over(before), F.lit(0)) / span

    means = [average(span) for span in SPANS]
    return F.array(*means, *[share * means[0] + (1 - share) * mean for share in BLENDS for mean in means[1:]])


def forecast_active_authors(monthly: DataFrame, first: str, last: str) -> DataFrame:
    """``subreddit_id, date, forecast`` for every month from ``first`` to ``last``.

    ``monthly`` has ``subreddit_id, date, unique_authors``; a month without a row counts as 0.
    A community is forecast from the month after its first row on.
    """
    history = monthly.select("subreddit_id", month_index(F.col("date")).alias("month"), F.col("unique_authors").alias("count"))
    start, end = month_index(F.lit(first)), month_index(F.lit(last))
    known = history.groupBy("subreddit_id").agg(F.min("month").alias("known"))
    wanted = known.select("subreddit_id", F.greatest(F.col("known") + 1, start - JUDGED).alias("from")).where(
        F.col("from") <= end).select("subreddit_id", F.explode(F.sequence("from", end)).alias("month"), F.lit(True).alias("wanted"))
    rows = history.join(wanted, ["subreddit_id", "month"], "full").withColumn("count", F.coalesce("count", F.lit(0)))
    rows = rows.withColumn("forecasts", _predictors("count")).where("wanted").withColumn(
        "class", F.floor(F.log2(1 + F.element_at("forecasts", len(SPANS)))))  # by the average of a year

    errors = rows.select("month", "class", "count", F.posexplode("forecasts").alias("predictor", "forecast")).groupBy(
        "class", "predictor", "month").agg(F.sum(F.abs(F.col("forecast") - F.col("count"))).alias("error"))
    before = Window.partitionBy("class", "predictor").orderBy("month").rangeBetween(-JUDGED, -1)
    best = errors.withColumn("error", F.coalesce(F.sum("error").over(before), F.lit(0.0))).groupBy("class", "month").agg(
        F.min(F.struct("error", "predictor"))["predictor"].alias("best"))
    return rows.where(F.col("month") >= start).join(best, ["class", "month"]).select(
        "subreddit_id", add_months_to_key(F.lit("0000-01"), F.col("month")).alias("date"),
        F.get("forecasts", "best").alias("forecast"))
