"""Forecast daily searches per category from a linear trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partkin.functions.utc import utc_day_number
from partkin.plans.keyed import fill_null_strings, deduplicate_searches
from partkin.sources.scratch import materialize_with_metrics

# Half-life of the exponential decay applied to each day's weight in the fit.
HALF_LIFE_DAYS = 120
# Search count at which a category's own seasonality and the site-wide one are weighted equally.
PATTERN_PRIOR_SEARCHES = 2_000
# The slope is shrunk towards zero unless the history spans many more days than this.
TREND_PRIOR_DAYS = 28


def forecast_category_demand(
    search_log: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Backtest on the log's last ``horizon_days``, returning ``forecast`` and ``actual`` counts.

    The model is a weekday factor times a linear trend, fitted to the earlier days in closed form by
    weighted least squares. After one aggregation, each window has at most one row per day.
    """
    searches = fill_null_strings(search_log).withColumn(
        "day", utc_day_number("search_ts")
    )
    daily_counts = (
        deduplicate_searches(searches, "category", "day")
        .groupBy("category", "day")
        .count()
    )
    daily_counts, day_range = materialize_with_metrics(
        daily_counts, first=F.min("day"), last=F.max("day")
    )
    last_day = day_range["last"] or 0
    forecast_start = last_day - horizon_days + 1
    is_history = F.col("day") < forecast_start
    weekday = F.pmod("day", F.lit(7)).alias("weekday")

    date_spine = F.explode(
        F.sequence(F.lit(min(day_range["first"] or 0, forecast_start)), F.lit(last_day))
    )
    history = daily_counts.filter(is_history)
    site_weekday_totals = history.groupBy(weekday).agg(
        F.sum("count").alias("site_searches")
    )
    daily_series = (
        history.select("category")
        .distinct()
        .withColumn("day", date_spine)
        .join(daily_counts, ["category", "day"], "left")
        .withColumn("weekday", weekday)
        .join(F.broadcast(site_weekday_totals), "weekday", "left")
        .fillna(0)
    )
    fitted = daily_series.withColumn("factor", _weekday_factor(is_history))
    fitted = fitted.withColumn(
        "forecast", F.col("factor") * _trend_line(is_history, forecast_start)
    )
    search_day = F.date_from_unix_date("day").alias("search_day")
    actual = F.col("count").alias("actual")
    return fitted.filter(~is_history).select("category", search_day, actual, "forecast")


def _weekday_factor(is_history: Column) -> Column:
    """Return a weekday's searches relative to the daily mean, shrunk towards the site-wide ratio."""
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", "weekday")
    searches = F.when(is_history, F.col("count"))
    site_daily_avg = F.try_divide(
        "site_searches", F.count(searches).over(weekday_window)
    )
    site_factor = site_daily_avg / F.avg(F.when(is_history, site_daily_avg)).over(
        category_window
    )
    category_factor = F.avg(searches).over(weekday_window) / F.avg(searches).over(
        category_window
    )
    total_searches = F.sum(searches).over(category_window)
    category_weight = total_searches / (total_searches + PATTERN_PRIOR_SEARCHES)
    return F.coalesce(
        category_weight * category_factor + (1 - category_weight) * site_factor,
        F.lit(1.0),
    )


def _trend_line(is_history: Column, forecast_start: int) -> Column:
    """Return deseasonalized daily searches from a recency-weighted linear fit to the history."""
    time = (F.col("day") - forecast_start).cast("double")
    recency_weight = F.when(is_history, F.pow(F.lit(2.0), time / HALF_LIFE_DAYS))

    def weighted_sum(value: Column) -> Column:
        return F.sum(recency_weight * value).over(Window.partitionBy("category"))

    factor, searches = F.col("factor"), F.col("count")
    exposure = weighted_sum(factor)
    level = weighted_sum(searches) / exposure
    mean_time = weighted_sum(factor * time) / exposure
    time_variance = (
        weighted_sum(factor * time * time) / exposure - mean_time * mean_time
    )
    slope = (weighted_sum(searches * time) / exposure - level * mean_time) / (
        time_variance + TREND_PRIOR_DAYS**2
    )
    return F.greatest(level + slope * (time - mean_time), F.lit(0.0))
