"""Robust monthly baselines and forecasts per series.

A series is the monthly amount of one (dataset, country) over a fixed
range of months, 0 for a month without rows.  Spark builds the series
(one aggregation plus a generated month range per key, never a cross
join); only the per-series arithmetic that has no SQL form, iterative
trimming, runs in a grouped pandas function, on groups bounded by the
number of months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.periods import month_index_of
from driftcheck.operators.history import monthly_sums


def monthly_series(facts: DataFrame, keys: list[str], first_period: str, last_period: str) -> DataFrame:
    """Every key with rows, one row per month of the range: ``keys, idx, amount`` (0 when empty)."""
    sums = monthly_sums(facts, keys)
    lo, hi = month_index_of(first_period), month_index_of(last_period)
    in_range = sums.where(F.col("idx").between(lo, hi))
    grid = (
        in_range.select(*keys)
        .distinct()
        .select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("idx"))
    )
    found = in_range.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("idx").alias("_k_idx"), "amount")
    condition = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("idx") == F.col("_k_idx")]
    joined = grid.join(found, condition, "left")
    return joined.select(
        *keys,
        "idx",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("amount"),
    )


def trim_outliers(values: np.ndarray, width: float) -> tuple[int, float, float, int]:
    """Repeatedly drop values further than ``width`` standard deviations from the mean.

    Returns (kept, mean, population standard deviation, passes that removed something).
    """
    kept = np.asarray(values, dtype=float)
    rounds = 0
    while kept.size:
        mean = kept.mean()
        spread = kept.std()
        far = np.abs(kept - mean) > width * spread
        if not far.any():
            return int(kept.size), float(mean), float(spread), rounds
        kept = kept[~far]
        rounds += 1
    return 0, float("nan"), float("nan"), rounds


def trimmed_baseline(
    facts: DataFrame, keys: list[str], first_period: str, last_period: str, width: float = 2.5
) -> DataFrame:
    """Per key: months kept after iterative trimming, their mean (baseline) and spread."""
    series = monthly_series(facts, keys, first_period, last_period)
    schema = ", ".join(
        [f"{k} {series.schema[k].dataType.simpleString()}" for k in keys]
        + ["kept_months int", "baseline double", "spread double", "rounds int"]
    )

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        kept, mean, spread, rounds = trim_outliers(pdf.sort_values("idx")["amount"].to_numpy(), width)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(kept_months=kept, baseline=mean, spread=spread, rounds=rounds)
        return pd.DataFrame([row])

    return series.groupBy(*keys).applyInPandas(per_key, schema)


def trend_forecast(
    series: DataFrame, keys: list[str], history: int = 6, band: float = 3.0, min_points: int = 3
) -> DataFrame:
    """Forecast each month from a straight line fitted to the ``history`` months before it.

    Adds one month past the end of every series (its ``actual`` is NULL),
    so the last row is next month's forecast.  ``flagged`` marks months
    whose actual amount lies outside ``forecast +/- band * spread``, where
    spread is the standard deviation of the fitted months (at least 1% of
    the forecast, so a flat history does not flag every cent).  The fit
    uses window sums over a frame of at most ``history`` rows per key.
    """
    from pyspark.sql import Window

    last = series.groupBy(*keys).agg(F.max("idx").alias("_last"))
    extra = last.select(*keys, (F.col("_last") + 1).alias("idx"), F.lit(None).cast("double").alias("amount"))
    rows = series.select(*keys, "idx", "amount").unionByName(extra)
    w = Window.partitionBy(*keys).orderBy("idx").rowsBetween(-history, -1)
    t = F.col("idx").cast("double")
    y = F.col("amount")
    stats = rows.select(
        *keys,
        "idx",
        "amount",
        F.count(y).over(w).alias("_n"),
        F.sum(t).over(w).alias("_st"),
        F.sum(y).over(w).alias("_sy"),
        F.sum(t * y).over(w).alias("_sty"),
        F.sum(t * t).over(w).alias("_stt"),
        F.stddev_pop(y).over(w).alias("_sd"),
    )
    n = F.col("_n").cast("double")
    denom = n * F.col("_stt") - F.col("_st") * F.col("_st")
    slope = F.when(denom != 0, (n * F.col("_sty") - F.col("_st") * F.col("_sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("_sy") - slope * F.col("_st")) / n
    forecast = F.when(F.col("_n") >= min_points, intercept + slope * t)
    spread = F.greatest(F.col("_sd"), F.abs(forecast) * 0.01)
    out = stats.select(*keys, "idx", F.col("amount").alias("actual"), forecast.alias("forecast"), spread.alias("spread"))
    return out.select(
        *keys,
        "idx",
        "actual",
        "forecast",
        (F.col("forecast") - band * F.col("spread")).alias("lower"),
        (F.col("forecast") + band * F.col("spread")).alias("upper"),
        (F.col("actual") - F.col("forecast")).alias("deviation"),
        F.coalesce(F.abs(F.col("actual") - F.col("forecast")) > band * F.col("spread"), F.lit(False)).alias("flagged"),
    )
