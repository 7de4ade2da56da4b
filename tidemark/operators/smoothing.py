"""Monthly series and additive Holt-Winters smoothing for many series in parallel.

A series is one row per key: its first month, its values as an array in month order, its
length and whether a month is missing. Building it gathers one value per month per key;
a monthly series is bounded by its time span (a century is 1,200 values) however many
raw rows fed it, so this never gathers raw data into a task.

The model is additive error correction with trend and a 12-month season. With level ``l``,
trend ``b``, the season value ``s`` of step t's position and ``e = y_t - (l + b + s)``:
``l <- l + b + alpha e``, ``b <- b + alpha beta e``, ``s <- s + gamma e``. The start is
``l`` = mean of the first year, ``b`` = (mean of the second year - l) / 12 and the first
year's values minus ``l`` as seasons. The fit error is the sum of ``e^2`` over all steps.

* Fixed parameters run as one SQL ``aggregate`` fold per series, entirely in the JVM.
* Fitting (see :func:`fit_parameters`) searches a parameter grid, then finer grids around
  the best point, for each series inside ``applyInPandas``: the grid is evaluated at once as NumPy vectors over the
  months, which a SQL fold cannot express without multiplying every series by the grid.
  Series are spread over tasks by key; each task holds only its own series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import year_month

PERIOD = 12
DEFAULT_ALPHA, DEFAULT_BETA, DEFAULT_GAMMA = 0.3, 0.1, 0.2


def regularize_monthly(df: DataFrame, keys: list[str], month: str, value: str) -> DataFrame:
    """One row per key and calendar month from the key's first to last month.

    ``df`` has at most one row per key and month (``month`` a date at the month start).
    Months inside the span without a row get a NULL value.
    """
    span = df.groupBy(*keys).agg(F.min(month).alias("__lo"), F.max(month).alias("__hi"))
    grid = span.select(*keys, F.explode(F.sequence("__lo", "__hi", F.expr("interval 1 month")))
                       .alias(month))
    return grid.join(df.select(*keys, month, value), [*keys, month], "left")


def series_arrays(regular: DataFrame, keys: list[str], month: str, value: str) -> DataFrame:
    """Collapse a regular monthly table into one row per key.

    Columns: keys, ``start`` (first month), ``y`` (array<double> in month order), ``n`` and
    ``complete`` (false when a value is NULL).
    """
    packed = F.array_sort(F.collect_list(F.struct(F.col(month).alias("m"),
                                                  F.col(value).cast("double").alias("v"))))
    out = regular.groupBy(*keys).agg(packed.alias("__pts"))
    return out.select(
        *keys,
        F.col("__pts")[0]["m"].alias("start"),
        F.transform("__pts", lambda p: p["v"]).alias("y"),
        F.size("__pts").alias("n"),
        F.forall("__pts", lambda p: p["v"].isNotNull()).alias("complete"),
    )


def usable(series: DataFrame, min_len: int = 2 * PERIOD) -> Column:
    """Series the model can start on: no missing month and at least two seasons."""
    return F.col("complete") & (F.col("n") >= F.lit(min_len))


def _fold_sql(alpha: str, beta: str, gamma: str, level: str, trend: str, seasons: str) -> str:
    """The recursion as one expression; all arguments are SQL over the columns of a series."""
    e = "(y[t] - (st.l + st.b + st.s[t % 12]))"
    return f"""
    aggregate(
      sequence(0, n - 1),
      named_struct('l', {level}, 'b', {trend}, 's', {seasons}, 'sse', 0D),
      (st, t) -> named_struct(
        'l', st.l + st.b + {alpha} * {e},
        'b', st.b + {alpha} * {beta} * {e},
        's', transform(st.s, (x, i) -> IF(i = t % 12, x + {gamma} * {e}, x)),
        'sse', st.sse + {e} * {e}))
    """


def _year_mean(first: int) -> str:
    return f"(aggregate(slice(y, {first}, 12), 0D, (acc, z) -> acc + z) / 12)"


_TREND = f"(({_year_mean(13)} - {_year_mean(1)}) / 12)"


def holt_winters_fixed(series: DataFrame, alpha: float = DEFAULT_ALPHA,
                       beta: float = DEFAULT_BETA, gamma: float = DEFAULT_GAMMA) -> DataFrame:
    """Final state and squared error per usable series at fixed parameters.

    Adds ``alpha, beta, gamma, sse, level, trend, seasonals`` (seasonals indexed by month
    position modulo 12). Unusable series are dropped.
    """
    fold = _fold_sql(f"{alpha!r}D", f"{beta!r}D", f"{gamma!r}D", _year_mean(1), _TREND,
                     f"transform(slice(y, 1, 12), x -> x - {_year_mean(1)})")
    state = series.where(usable(series)).withColumn("__st", F.expr(fold))
    return state.select(
        *[c for c in series.columns if c not in ("complete",)],
        F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"), F.lit(gamma).alias("gamma"),
        F.col("__st.sse").alias("sse"), F.col("__st.l").alias("level"),
        F.col("__st.b").alias("trend"), F.col("__st.s").alias("seasonals"))


def without_trend_in_seasons(model: DataFrame) -> DataFrame:
    """The models' final states, had they started with the trend taken out of the first season.

    The usual start counts the growth within the first year as season, which short series never
    unlearn. This one puts the level before the first month, so a series that is exactly a line
    plus a yearly pattern is forecast exactly. The parameters stay as they are.
    """
    level = f"({_year_mean(1)} - 6.5D * {_TREND})"
    fold = _fold_sql("alpha", "beta", "gamma", level, _TREND,
                     f"transform(slice(y, 1, 12), (x, i) -> x - {level} - (i + 1) * {_TREND})")
    return model.withColumn("__st", F.expr(fold)).withColumns({
        "level": F.col("__st.l"), "trend": F.col("__st.b"), "seasonals": F.col("__st.s")}).drop("__st")


def forecast(model: DataFrame, keys: list[str], horizon: int = 12) -> DataFrame:
    """``keys, h, month, year_month, forecast`` for h = 1..horizon after each series' end."""
    steps = model.select(*keys, "start", "n", "level", "trend", "seasonals",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    season = F.element_at("seasonals", ((F.col("n") + F.col("h") - 1) % PERIOD + 1).cast("int"))
    month = F.add_months("start", (F.col("n") + F.col("h") - 1).cast("int"))
    return steps.select(*keys, "h", month.alias("month"), year_month(month).alias("year_month"),
                        (F.col("level") + F.col("h") * F.col("trend") + season).alias("forecast"))


# Fitting -----------------------------------------------------------------------------------

def _run(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray,
         burn_in: int = 0):
    """Vectorised fold over parameter vectors.

    Returns the squared error over all steps, the squared error over the steps from
    ``burn_in`` on, and the final level, trend and seasons (G x 12).
    """
    g = alpha.shape[0]
    l0 = y[:PERIOD].mean()
    level = np.full(g, l0)
    trend = np.full(g, (y[PERIOD:2 * PERIOD].mean() - l0) / PERIOD)
    seasons = np.tile(y[:PERIOD] - l0, (g, 1))
    sse = np.zeros(g)
    tail = np.zeros(g)
    ab = alpha * beta
    for t, yt in enumerate(y):
        pos = t % PERIOD
        e = yt - (level + trend + seasons[:, pos])
        level = level + trend + alpha * e
        trend = trend + ab * e
        seasons[:, pos] = seasons[:, pos] + gamma * e
        sse = sse + e * e
        if t >= burn_in:
            tail = tail + e * e
    return sse, tail, level, trend, seasons


def _grid(lo: np.ndarray, hi: np.ndarray, steps: int) -> np.ndarray:
    axes = [np.linspace(lo[i], hi[i], steps) for i in range(3)]
    mesh = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, 3)
    return np.clip(mesh, 0.0, 1.0)


def fit_parameters(y: np.ndarray, steps: int = 11, refine_rounds: int = 3) -> tuple:
    """Smoothing parameters by least squared one-step error, found by nested grid search.

    The start state is estimated from the first two seasons, so the errors of those months
    mostly measure the start-up, not the parameters. The search therefore minimises the
    squared one-step error of the last twelve months, among parameters whose error over the
    whole series does not exceed that of the defaults (alpha 0.3, beta 0.1, gamma 0.2).
    Each round searches a finer grid around the best point so far; ties go to
    the candidate found first. Returns ``(alpha, beta, gamma, sse, level, trend, seasons)``
    with ``sse`` over the whole series.
    """
    burn_in = len(y) - PERIOD
    default = np.array([[DEFAULT_ALPHA, DEFAULT_BETA, DEFAULT_GAMMA]])
    limit = _run(y, default[:, 0], default[:, 1], default[:, 2], burn_in)[0][0]
    cands = np.vstack([default, _grid(np.zeros(3), np.ones(3), steps)])
    best, best_score = default[0].copy(), np.inf
    width = 1.0 / (steps - 1)
    for _ in range(refine_rounds + 1):
        sse, tail, *_ = _run(y, cands[:, 0], cands[:, 1], cands[:, 2], burn_in)
        score = np.where(np.isfinite(sse) & (sse <= limit), tail, np.inf)
        i = int(np.argmin(score))
        if score[i] < best_score:
            best, best_score = cands[i].copy(), float(score[i])
        cands = _grid(best - width, best + width, steps)
        width = width * 2.0 / (steps - 1)
    sse, _, level, trend, seasons = _run(y, best[:1], best[1:2], best[2:3], burn_in)
    return (float(best[0]), float(best[1]), float(best[2]), float(sse[0]), float(level[0]),
            float(trend[0]), [float(v) for v in seasons[0]])


FIT_FIELDS = [
    T.StructField("alpha", T.DoubleType()), T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()), T.StructField("sse", T.DoubleType()),
    T.StructField("level", T.DoubleType()), T.StructField("trend", T.DoubleType()),
    T.StructField("seasonals", T.ArrayType(T.DoubleType())),
]


def holt_winters_fit(series: DataFrame, keys: list[str]) -> DataFrame:
    """Fitted parameters, squared error and final state per usable series.

    Output: keys, ``start, y, n`` and the fit fields. Unusable series get no row.
    """
    ok = series.where(usable(series)).select(*keys, "start", "y", "n")
    schema = T.StructType([f for f in ok.schema.fields] + FIT_FIELDS)
    names = schema.fieldNames()

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.to_dict("records"):
            y = np.asarray(rec["y"], dtype=float)
            rows.append({**rec, **dict(zip([f.name for f in FIT_FIELDS], fit_parameters(y)))})
        return pd.DataFrame(rows, columns=names)

    group_cols = keys if keys else [F.lit(0)]
    return ok.groupBy(*group_cols).applyInPandas(fit_group, schema)
