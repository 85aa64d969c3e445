"""Ordered scans over keyed series that stay parallel when one series is huge.

A plain window ``partitionBy(series).orderBy(ts)`` puts each series in one task; a station or source
that holds a third of all rows would then be one task. ``series_scan`` instead partitions by
``(series, bucket)``, where the bucket is a coarse, order-preserving cut of the ordering key (a day,
an hour). Each bucket is scanned on its own; a small per-bucket summary is then scanned in order per
series to carry values across bucket edges, and joined back. The raw rows are shuffled once.

Outputs, for each row in series order:

- ``position``: 1-based row position in the whole series.
- ``previous[name]``: the expression's value on the previous row of the series (NULL on the first).
- ``last_nonnull[name]``: ``struct(pos, v)`` of the nearest non-NULL value at or before the row.
- ``next_nonnull[name]``: ``struct(pos, v)`` of the nearest non-NULL value at or after the row.
- ``running_sum[name]``: sum of the expression over rows at or before the row (0 when none).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow


def series_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    *,
    position: str | None = None,
    previous: Mapping[str, Column] | None = None,
    last_nonnull: Mapping[str, Column] | None = None,
    next_nonnull: Mapping[str, Column] | None = None,
    running_sum: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Scan each series (rows equal on ``keys``) in ``order``; ``order`` must be unique within a series
    and ``bucket`` must not decrease along it. See the module docstring for the outputs."""
    previous = dict(previous or {})
    last_nonnull = dict(last_nonnull or {})
    next_nonnull = dict(next_nonnull or {})
    running_sum = dict(running_sum or {})
    keys = list(keys)
    # A bucket given by name is used as is, so a partitioning the input already has on it is kept.
    b = bucket if isinstance(bucket, str) else "_bucket"
    part = [*keys, b]

    exprs = {}
    for kind, m in (("p", previous), ("l", last_nonnull), ("n", next_nonnull), ("s", running_sum)):
        for name, expr in m.items():
            exprs[f"_{kind}_{name}"] = expr
    base = df if isinstance(bucket, str) else df.withColumn(b, bucket)
    for tmp, expr in exprs.items():
        base = base.withColumn(tmp, expr)

    w = Window.partitionBy(*part).orderBy(*order)
    run = w.rowsBetween(_UNB, _CUR)
    wd = Window.partitionBy(*part).orderBy(*[F.col(o).desc() for o in order])
    rund = wd.rowsBetween(_UNB, _CUR)

    # Window expressions that share a specification are computed in one select, so Spark plans
    # one Window operator per specification (ascending and descending) instead of one per column.
    local = base.withColumn("_lpos", F.row_number().over(w))
    asc = []
    for name in previous:
        asc.append(F.lag(F.struct(F.col(f"_p_{name}").alias("v"))).over(w).alias(f"_lp_{name}"))
    for name in last_nonnull:
        v = F.col(f"_l_{name}")
        asc.append(F.last(F.when(v.isNotNull(), F.struct(F.col("_lpos").alias("pos"), v.alias("v"))), True).over(run).alias(f"_ll_{name}"))
    for name in running_sum:
        asc.append(F.sum(F.col(f"_s_{name}")).over(run).alias(f"_ls_{name}"))
    if asc:
        local = local.select("*", *asc)
    desc = []
    for name in next_nonnull:
        v = F.col(f"_n_{name}")
        desc.append(F.last(F.when(v.isNotNull(), F.struct(F.col("_lpos").alias("pos"), v.alias("v"))), True).over(rund).alias(f"_ln_{name}"))
    if desc:
        local = local.select("*", *desc)

    # One summary row per (series, bucket), aggregated from rows already partitioned by that key.
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name in previous:
        aggs.append(
            F.max(F.struct(F.col("_lpos").alias("o"), F.struct(F.col(f"_p_{name}").alias("v")).alias("v"))).alias(f"_bp_{name}")
        )
    for name in last_nonnull:
        v = F.col(f"_l_{name}")
        aggs.append(F.max(F.when(v.isNotNull(), F.struct(F.col("_lpos").alias("pos"), v.alias("v")))).alias(f"_bl_{name}"))
    for name in next_nonnull:
        v = F.col(f"_n_{name}")
        aggs.append(F.min(F.when(v.isNotNull(), F.struct(F.col("_lpos").alias("pos"), v.alias("v")))).alias(f"_bn_{name}"))
    for name in running_sum:
        aggs.append(F.sum(F.col(f"_s_{name}")).alias(f"_bs_{name}"))
    summary = local.groupBy(*part).agg(*aggs)

    wb = Window.partitionBy(*keys).orderBy(b)
    pre = wb.rowsBetween(_UNB, -1)
    wbd = Window.partitionBy(*keys).orderBy(F.col(b).desc())
    pred = wbd.rowsBetween(_UNB, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(pre), F.lit(0)))

    def globalize(c: str) -> Column:
        s = F.col(c)
        return F.when(s.isNotNull(), F.struct((s["pos"] + F.col("_off")).alias("pos"), s["v"].alias("v")))

    carry_cols = [*part, "_off"]
    for name in previous:
        summary = summary.withColumn(f"_cp_{name}", F.lag(F.col(f"_bp_{name}")["v"]).over(wb))
        carry_cols.append(f"_cp_{name}")
    for name in last_nonnull:
        summary = summary.withColumn(f"_cl_{name}", F.last(globalize(f"_bl_{name}"), True).over(pre))
        carry_cols.append(f"_cl_{name}")
    for name in next_nonnull:
        summary = summary.withColumn(f"_cn_{name}", F.last(globalize(f"_bn_{name}"), True).over(pred))
        carry_cols.append(f"_cn_{name}")
    for name in running_sum:
        summary = summary.withColumn(f"_cs_{name}", F.coalesce(F.sum(f"_bs_{name}").over(pre), F.lit(0)))
        carry_cols.append(f"_cs_{name}")
    summary = summary.select(*carry_cols)

    out = local.join(summary, on=part, how="inner")

    if position:
        out = out.withColumn(position, F.col("_lpos") + F.col("_off"))
    for name in previous:
        out = out.withColumn(name, F.coalesce(F.col(f"_lp_{name}"), F.col(f"_cp_{name}"))["v"])
    for name in last_nonnull:
        out = out.withColumn(name, F.coalesce(globalize(f"_ll_{name}"), F.col(f"_cl_{name}")))
    for name in next_nonnull:
        out = out.withColumn(name, F.coalesce(globalize(f"_ln_{name}"), F.col(f"_cn_{name}")))
    for name in running_sum:
        out = out.withColumn(name, F.coalesce(F.col(f"_ls_{name}"), F.lit(0)) + F.col(f"_cs_{name}"))
    drop = [c for c in out.columns if c.startswith("_") and c != b or c == "_bucket"]
    return out.drop(*drop)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (exact repeats collapse to one)."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
