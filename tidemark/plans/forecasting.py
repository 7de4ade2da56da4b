"""Forecasting jobs: monthly play series per region, revenue per category, service users.

Series are built with Spark aggregates; the models come from
:mod:`tidemark.operators.smoothing`. Keys are explicit so any number of series run at once;
an empty key list is a single series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import smoothing
from tidemark.functions.parse import month_start, round_half_even


def monthly_region_counts(m: dict[str, DataFrame]) -> DataFrame:
    """Plays per region text and month start; undated or region-less plays are left out."""
    logs = m["listening_logs"].where(F.col("region").isNotNull() & F.col("listen_time").isNotNull())
    return (logs.groupBy("region", F.trunc("listen_time", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("listens")))


def regularize_monthly_listens(m: dict[str, DataFrame]) -> DataFrame:
    """Per region, every month from its first to last month with plays; gaps are NULL."""
    return smoothing.regularize_monthly(monthly_region_counts(m), ["region"], "month", "listens") \
        .select("region", "month", "listens")


def region_series(m: dict[str, DataFrame]) -> DataFrame:
    return smoothing.series_arrays(regularize_monthly_listens(m), ["region"], "month", "listens")


def holt_winters_forecast_fixed(m: dict[str, DataFrame], alpha: float = smoothing.DEFAULT_ALPHA,
                                beta: float = smoothing.DEFAULT_BETA,
                                gamma: float = smoothing.DEFAULT_GAMMA) -> DataFrame:
    """Twelve forecasts per usable region series at fixed smoothing parameters."""
    model = smoothing.holt_winters_fixed(region_series(m), alpha, beta, gamma)
    fc = smoothing.forecast(model, ["region"])
    return fc.select("region", "year_month", "forecast",
                     round_half_even("forecast").alias("predicted_listens"))


def holt_winters_fit_params(m: dict[str, DataFrame]) -> DataFrame:
    """Fitted parameters and squared error per usable region series."""
    fit = smoothing.holt_winters_fit(region_series(m), ["region"])
    return fit.select("region", F.col("n").cast("int").alias("n_months"), "alpha", "beta",
                      "gamma", "sse")


def forecast_listens_by_region(m: dict[str, DataFrame]) -> DataFrame:
    """Twelve forecasts per region series from its fitted parameters, rounded to plays."""
    fit = smoothing.holt_winters_fit(region_series(m), ["region"])
    fc = smoothing.forecast(smoothing.without_trend_in_seasons(fit), ["region"])
    return fc.select("region", "year_month", "forecast",
                     round_half_even("forecast").alias("predicted_listens"))


def forecast_backtest_by_region(m: dict[str, DataFrame], held_out: int = 6) -> DataFrame:
    """How well the last months would have been forecast from the months before them.

    Per region and held-out month: the actual plays, the plays a year earlier as the simplest
    forecast, ours, and the parameters fitted without the held-out months. Series that leave less
    than two years to learn from get no rows.
    """
    whole = region_series(m).where(F.col("complete") & (F.col("n") >= 2 * smoothing.PERIOD + held_out))
    known = whole.select("region", "start", "complete", (F.col("n") - held_out).alias("n"),
                         F.slice("y", 1, F.col("n") - held_out).alias("y"))
    model = smoothing.without_trend_in_seasons(smoothing.holt_winters_fit(known, ["region"]))
    fc = smoothing.forecast(model, ["region", "alpha", "beta", "gamma"], held_out)
    place = F.col("n") - held_out + F.col("h")
    return (fc.join(whole.select("region", "y", "n"), "region")
            .select("region", "year_month", F.element_at("y", place).cast("bigint").alias("actual"),
                    F.element_at("y", place - smoothing.PERIOD).cast("bigint").alias("naive_forecast"),
                    "forecast", "alpha", "beta", "gamma"))


def history_with_forecast(m: dict[str, DataFrame]) -> DataFrame:
    """Chart data per region: actual months, then the last actual month and 12 forecasts.

    The last actual month appears twice, as the end of the 'actual' segment and the start
    of the 'forecast' segment, and only those two rows are marked as the boundary.
    """
    regular = regularize_monthly_listens(m)
    model = smoothing.holt_winters_fixed(region_series(m))
    ends = model.select("region", F.add_months("start", (F.col("n") - 1).cast("int")).alias("last"))
    actual = regular.join(ends, "region").select(
        "region", "month", F.lit("actual").alias("kind"),
        F.col("listens").cast("double").alias("value"),
        (F.col("month") == F.col("last")).alias("is_boundary"))
    bridge = actual.where(F.col("is_boundary")).withColumn("kind", F.lit("forecast"))
    fc = smoothing.forecast(model, ["region"]).select(
        "region", "month", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"),
        F.lit(False).alias("is_boundary"))
    return actual.unionByName(bridge).unionByName(fc)


def category_revenue_series(monthly_by_category: DataFrame) -> DataFrame:
    """Revenue series per non-NULL category; months without orders inside the span are 0."""
    rows = monthly_by_category.where(F.col("category").isNotNull()).select(
        "category", F.to_date(F.concat("year_month", F.lit("-01"))).alias("month"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("revenue").isNull().alias("missing"))
    regular = smoothing.regularize_monthly(rows, ["category"], "month", "revenue")
    flags = rows.groupBy("category").agg(F.max(F.col("missing").cast("int")).alias("has_null"))
    filled = regular.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    series = smoothing.series_arrays(filled, ["category"], "month", "revenue")
    return series.join(flags.where(F.col("has_null") == 0).select("category"), "category",
                       "left_semi")


def forecast_revenue_by_category(monthly_by_category: DataFrame) -> DataFrame:
    """Twelve-month fitted revenue forecast per category with 24 or more months of history."""
    fit = smoothing.holt_winters_fit(category_revenue_series(monthly_by_category), ["category"])
    fc = smoothing.forecast(fit, ["category"])
    return fc.select("category", "year_month", F.col("forecast").alias("forecast_revenue"))


def read_series_csv(spark, path: str) -> DataFrame:
    """Read a monthly statistics CSV (``year, month, c1, cat1, target``; BOM allowed).

    Returns ``month`` (first day) and ``target`` sorted by month. An impossible month or a
    repeated month makes the job fail when it runs.
    """
    df = (spark.read.schema("year int, month int, c1 double, cat1 int, target bigint")
          .option("header", True).option("encoding", "UTF-8").csv(path))
    dated = df.select(
        F.when(F.col("month").between(1, 12), month_start("year", "month")).otherwise(
            F.raise_error(F.concat(F.lit("impossible month "), F.coalesce(
                F.col("month").cast("string"), F.lit("(none)")))).cast("date")).alias("month"), "target")
    counts = dated.groupBy("month").agg(F.count(F.lit(1)).alias("__n"))
    checked = dated.join(counts, "month").select(
        "month",
        F.when(F.col("__n") > 1, F.raise_error(F.concat(F.lit("repeated month "),
                                                        F.col("month").cast("string"))))
        .otherwise(F.col("target")).cast("bigint").alias("target"))
    return checked.orderBy("month")


def forecast_single_series(series_rows: DataFrame, horizon: int = 12) -> DataFrame:
    """The notebook's forecast as one job: fit one series and forecast ``horizon`` months.

    ``series_rows`` has ``month`` and ``target``. A gap in the months or fewer than 24 months
    is an error, raised when the job runs.
    """
    keyed = series_rows.withColumn("__series", F.lit(0))
    regular = smoothing.regularize_monthly(keyed, ["__series"], "month", "target")
    series = smoothing.series_arrays(regular, ["__series"], "month", "target")
    # A condition of its own, ahead of the fit, which passes over series that it can't use.
    checked = series.where(
        F.when(~F.col("complete"), F.raise_error(F.lit("gap in the monthly series")).cast("boolean"))
        .when(F.col("n") < 24, F.raise_error(F.lit("series shorter than 24 months")).cast("boolean"))
        .otherwise(F.lit(True)))
    fit = smoothing.holt_winters_fit(checked.withColumn("complete", F.lit(True)), ["__series"])
    fc = smoothing.forecast(smoothing.without_trend_in_seasons(fit), ["__series"], horizon)
    return fc.select("year_month", round_half_even("forecast").alias("predicted_users"))
