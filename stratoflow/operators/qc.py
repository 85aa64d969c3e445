"""Quality control of station series: step check, minimum check and linear gap fill.

The series of a station is its rows ordered by time. All checks and fills for all variables run in
one ``series_scan``, so the observations are shuffled once, by (station, day).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.functions.values import is_infinite, nan_to_null, normalize_station
from stratoflow.operators.series import series_scan

MEASURES = ("temperature", "dewpoint", "wind_speed", "wind_direction", "precipitation", "pressure", "visibility")

# Shipped QC configuration: largest allowed change between consecutive readings, and minimums.
STEP_LIMITS = {"temperature": 10.0, "pressure": 10.0, "wind_speed": 30.0}
MINIMUMS = {"precipitation": 0.0}

SERIES_BUCKET = "obs_day"


def station_series(obs: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Observations as clean series: station ids normalised, NaN as NULL, rows without a time dropped,
    and one row per (station, ts): the latest received (exact repeats collapse).

    The result is partitioned by (station, ``obs_day``) and carries ``obs_day`` so that the series
    scans that follow reuse that partitioning instead of shuffling again.
    """
    present = [m for m in measures if m in obs.columns]
    extra = [c for c in ("is_trace", "received", "source_file") if c in obs.columns]
    df = obs.where(F.col("ts").isNotNull()).select(
        normalize_station("station").alias("station"),
        "ts",
        *[nan_to_null(m).alias(m) for m in present],
        *extra,
    )
    df = df.withColumn(SERIES_BUCKET, F.to_date("ts"))
    # Newest arrival first; equal arrivals are ordered by their values so the pick is deterministic.
    tiebreak = [F.col(c) for c in ("received", "source_file", *present, "is_trace") if c in df.columns]
    w = Window.partitionBy("station", SERIES_BUCKET).orderBy(F.col("ts"), *[t.desc_nulls_last() for t in tiebreak])
    prev_ts = F.lag("ts").over(w)
    # Rows sorted by ts then newest arrival first: the first row of each ts is the one to keep.
    return df.withColumn("_first", prev_ts.isNull() | (prev_ts != F.col("ts"))).where("_first").drop("_first")


def step_change(v: Column, prev: Column) -> Column:
    """Change from the previous reading; NULL when either side is NULL or the difference is undefined."""
    return nan_to_null(v - prev)


def step_flag(change: Column, limit: float) -> Column:
    """Strictly over the limit. An infinite reading gives an infinite change on both of its edges."""
    return F.coalesce(F.abs(change) > F.lit(limit), F.lit(False))


def interpolate(p: Column, last: Column, nxt: Column) -> Column:
    """Linear interpolation by position between ``last`` and ``nxt`` (``struct(pos, v)`` each).

    With no later value the last one is carried; with no earlier value the result is NULL. An
    infinite neighbour gives that infinity; two infinities of opposite sign give NULL.
    """
    pa, va, pb, vb = last["pos"], last["v"], nxt["pos"], nxt["v"]
    linear = (vb - va) / (pb - pa).cast("double") * (p - pa).cast("double") + va
    both_inf = is_infinite(va) & is_infinite(vb)
    between = (
        F.when(both_inf, F.when(va == vb, va))
        .when(is_infinite(va), va)
        .when(is_infinite(vb), vb)
        .otherwise(linear)
    )
    return F.when(last.isNull(), F.lit(None).cast("double")).when(nxt.isNull(), va).otherwise(between)


def qc_scan(
    series: DataFrame,
    step_limits: Mapping[str, float] = STEP_LIMITS,
    fill: Sequence[str] = (),
    minimums: Mapping[str, float] = MINIMUMS,
    keys: Sequence[str] = ("station",),
    order: str = "ts",
    bucket: str = SERIES_BUCKET,
) -> DataFrame:
    """Adds, per variable: ``{v}_change`` and ``{v}_step`` for step limits, ``{v}_filled`` and
    ``{v}_was_filled`` for filled variables, and ``{v}_below_min`` for minimums. Variables absent
    from the input are skipped. Checks see the unfilled values."""
    cols = set(series.columns)
    steps = {v: lim for v, lim in step_limits.items() if v in cols}
    fills = [v for v in fill if v in cols]
    mins = {v: m for v, m in minimums.items() if v in cols}
    scanned = series_scan(
        series,
        keys,
        [order],
        bucket,
        position="qcpos" if fills else None,
        previous={f"qcprev_{v}": F.col(v) for v in steps},
        last_nonnull={f"qclast_{v}": F.col(v) for v in fills},
        next_nonnull={f"qcnext_{v}": F.col(v) for v in fills},
    )
    for v, lim in steps.items():
        scanned = scanned.withColumn(f"{v}_change", step_change(F.col(v), F.col(f"qcprev_{v}")))
        scanned = scanned.withColumn(f"{v}_step", step_flag(F.col(f"{v}_change"), lim))
    for v in fills:
        filled = F.coalesce(F.col(v), interpolate(F.col("qcpos"), F.col(f"qclast_{v}"), F.col(f"qcnext_{v}")))
        scanned = scanned.withColumn(f"{v}_filled", filled)
        scanned = scanned.withColumn(f"{v}_was_filled", F.col(v).isNull() & F.col(f"{v}_filled").isNotNull())
    for v, m in mins.items():
        scanned = scanned.withColumn(f"{v}_below_min", F.coalesce(F.col(v) < F.lit(m), F.lit(False)))
    return scanned.drop(*[c for c in scanned.columns if c.startswith("qc")])


def pass_rates(flags: DataFrame, checks: Mapping[str, str], keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key and check: points checked, points flagged, pass percentage and whether it passed.

    ``checks`` maps a check name to the boolean flag column it reads. The result is long: one row
    per key and check, built with a single aggregation and ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for name, flag in checks.items():
        aggs.append(F.count_if(F.col(flag)).alias(f"_f_{name}"))
    per_key = flags.groupBy(*keys).agg(*aggs)
    stack = ", ".join(f"'{name}', `_f_{name}`" for name in checks)
    long = per_key.selectExpr(*[f"`{k}`" for k in keys], "_total", f"stack({len(checks)}, {stack}) as (check_type, flagged)")
    return long.select(
        *keys,
        "check_type",
        F.col("_total").alias("total"),
        F.col("flagged"),
        F.try_divide((F.col("_total") - F.col("flagged")) * F.lit(100.0), F.col("_total")).alias("pass_rate"),
        (F.col("flagged") == 0).alias("passed"),
    )
