"""Alert rules over metric samples: range functions from running sums, conditions per series, and hold times.

A range function at time t needs only the first and the last sample of its range, since what lies between is the
difference of two running sums. Each sample is sent to the evaluation times at which it is the first or the last one,
so every series gets two small rows per time however long the range and however dense the samples.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.operators.metrics import LABEL_PATTERN, MICROS, label, valid_samples

STEP_S = 30
DAY_S = 86_400
#: The longest range that a rule looks back over, in seconds.
LONGEST_RANGE_S = 3600
#: Samples that one task works through, give or take a series. Each becomes many wide rows to sort, and they shrink so much
#: on the way between tasks that their bytes there don't tell how much memory they need.
TASK_SAMPLES = 50_000


@dataclass(frozen=True)
class Use:
    """How a metric enters a signal: a function over a range, for series with the given label.

    ``dropped`` is a label that the signal's series don't keep, so that series that differ in it are added up. With
    ``below`` the values go under the fraction line.
    """

    signal: str
    metric: str
    function: str
    range_s: int
    only: tuple[str, str] | None = None
    dropped: str | None = None
    below: bool = False


USES = (
    Use("task failure share", "weather_task_total", "rate", 300, ("status", "failure"), "status"),
    Use("task failure share", "weather_task_total", "rate", 300, None, "status", below=True),
    Use("task rate", "weather_task_total", "rate", 600),
    Use("active workers", "weather_active_workers", "latest", 300),
    Use("queue depth", "weather_queue_depth", "latest", 300),
    Use("download failure share", "weather_download_total", "rate", 600, ("status", "failure"), "status"),
    Use("download failure share", "weather_download_total", "rate", 600, None, "status", below=True),
    Use("download seconds", "weather_download_duration_seconds_sum", "rate", 300),
    Use("download seconds", "weather_download_duration_seconds_count", "rate", 300, below=True),
    Use("processing seconds", "weather_processing_duration_seconds_sum", "rate", 300),
    Use("processing seconds", "weather_processing_duration_seconds_count", "rate", 300, below=True),
    Use("checks passed", "weather_qc_pass_rate", "latest", 300),
    Use("error rate", "weather_errors_total", "rate", 300),
    Use("task seconds", "weather_task_duration_seconds_sum", "rate", 600, ("status", "success")),
    Use("task seconds", "weather_task_duration_seconds_count", "rate", 600, ("status", "success"), below=True),
    Use("idle processor share", "node_cpu_seconds_total", "instant rate", 300, ("mode", "idle"), "cpu"),
    Use("free memory share", "node_memory_MemAvailable_bytes", "latest", 300),
    Use("free memory share", "node_memory_MemTotal_bytes", "latest", 300, below=True),
    Use("free disk share", "node_filesystem_avail_bytes", "latest", 300, ("mountpoint", "/")),
    Use("free disk share", "node_filesystem_size_bytes", "latest", 300, ("mountpoint", "/"), below=True),
    Use("free disk tomorrow", "node_filesystem_avail_bytes", "in a day", 3600, ("mountpoint", "/")),
    Use("network errors", "node_network_transmit_errs_total", "rate", 300),
    Use("network errors", "node_network_receive_errs_total", "rate", 300),
    Use("broker memory share", "redis_memory_used_bytes", "latest", 300),
    Use("broker memory share", "redis_memory_max_bytes", "latest", 300, below=True),
    Use("broker connections", "redis_connected_clients", "latest", 300),
    Use("broker up", "up", "latest", 300, ("job", "redis")),
    Use("metrics server up", "up", "latest", 300, ("job", "prometheus")),
    Use("target up", "up", "latest", 300),
    Use("local storage", "weather_storage_used_bytes", "latest", 300, ("storage_type", "local_tmp")),
)
#: Signals that are the mean over their series, not the sum.
MEANS = ("idle processor share",)

# (rule, severity, signal, comparison, threshold, seconds that it must hold)
RULES = (
    ("HighTaskFailureRate", "warning", "task failure share", ">", 0.1, 300),
    ("CriticalTaskFailureRate", "critical", "task failure share", ">", 0.5, 120),
    ("NoTasksExecuting", "warning", "task rate", "=", 0.0, 900),
    ("NoActiveWorkers", "critical", "active workers", "=", 0.0, 300),
    ("LowWorkerCount", "warning", "active workers", "<", 2.0, 600),
    ("HighQueueDepth", "warning", "queue depth", ">", 100.0, 600),
    ("CriticalQueueDepth", "critical", "queue depth", ">", 500.0, 300),
    ("HighDownloadFailureRate", "warning", "download failure share", ">", 0.2, 300),
    ("SlowDownloads", "warning", "download seconds", ">", 300.0, 600),
    ("SlowProcessing", "warning", "processing seconds", ">", 600.0, 600),
    ("LowQCPassRate", "warning", "checks passed", "<", 80.0, 900),
    ("CriticalQCPassRate", "critical", "checks passed", "<", 50.0, 300),
    ("HighErrorRate", "warning", "error rate", ">", 1.0, 300),
    ("CriticalErrorRate", "critical", "error rate", ">", 5.0, 120),
    ("SlowTaskExecution", "warning", "task seconds", ">", 1800.0, 900),
    ("HighCPUUsage", "warning", "idle processor share", "<", 0.2, 600),
    ("CriticalCPUUsage", "critical", "idle processor share", "<", 0.05, 300),
    ("HighMemoryUsage", "warning", "free memory share", "<", 0.2, 600),
    ("CriticalMemoryUsage", "critical", "free memory share", "<", 0.05, 300),
    ("HighDiskUsage", "warning", "free disk share", "<", 0.2, 600),
    ("CriticalDiskUsage", "critical", "free disk share", "<", 0.05, 300),
    ("DiskWillFillIn24Hours", "warning", "free disk tomorrow", "<", 0.0, 300),
    ("HighNetworkErrors", "warning", "network errors", ">", 10.0, 300),
    ("RedisHighMemory", "warning", "broker memory share", ">", 0.8, 600),
    ("RedisHighConnections", "warning", "broker connections", ">", 100.0, 600),
    ("RedisDown", "critical", "broker up", "=", 0.0, 60),
    ("PrometheusDown", "critical", "metrics server up", "=", 0.0, 300),
    ("ExporterDown", "warning", "target up", "=", 0.0, 300),
    ("HighStorageUsage", "warning", "local storage", ">", 100.0 * 1024**3, 600),
)


def _scanned(samples: DataFrame, tasks: int) -> DataFrame:
    """Samples with their neighbours and running sums, series by series and day by day.

    A sample also belongs to the next day if a range may still reach back to it there, so no day needs another one and a
    long series is many tasks' work. Copies of a sample count once.
    """
    days = [F.floor((F.unix_seconds("ts") + later) / DAY_S) for later in (0, LONGEST_RANGE_S)]
    rows = valid_samples(samples).select("metric", "labels", "value", F.unix_micros("ts").alias("at"), F.explode(F.array_distinct(F.array(*days))).alias("day"))
    rows = rows.repartition(tasks, "metric", "labels", "day").dropDuplicates(["metric", "labels", "day", "at"])
    series = Window.partitionBy("metric", "labels", "day").orderBy("at")
    rows = rows.withColumns({"before": F.lag("at").over(series), "after": F.lead("at").over(series), "last": F.lag("value").over(series), "base": F.first("value").over(series)})
    # A counter that fell has restarted from zero.
    grown = F.when(F.col("last").isNull(), 0.0).when(F.col("value") < F.col("last"), F.col("value")).otherwise(F.col("value") - F.col("last"))
    x, y = F.col("at") / MICROS - F.col("day") * DAY_S, F.col("value") - F.col("base")
    rows = rows.withColumns({"grown": grown, "x": x, "y": y})
    sums = {"total": F.col("grown"), "n": F.lit(1.0), "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"), "sxy": F.col("x") * F.col("y")}
    return rows.withColumns({name: F.sum(term).over(series) for name, term in sums.items()})


def _functions(samples: DataFrame, start_s: int, end_s: int, tasks: int = 8) -> DataFrame:
    """(metric, labels, function, range_s, step, value): every range function that a use asks for, at each evaluation time."""
    asked = {}
    for use in USES:
        asked.setdefault(use.metric, set()).add((use.function, use.range_s))
    per_metric = F.create_map(*(c for m, found in asked.items() for c in (F.lit(m), F.array(*(F.struct(F.lit(f).alias("function"), F.lit(r).cast("long").alias("range_s")) for f, r in sorted(found))))))
    rows = _scanned(samples.where(F.col("metric").isin(list(asked))), tasks).select("*", F.inline(per_metric[F.col("metric")]))

    step, reach = STEP_S * MICROS, F.col("at") + F.col("range_s") * MICROS
    lowest = F.greatest(F.col("day") * (DAY_S // STEP_S), F.lit(-(-start_s // STEP_S)))
    highest = F.least((F.col("day") + 1) * (DAY_S // STEP_S) - 1, F.lit(end_s // STEP_S))

    def steps(begin: Column, stop: Column, role: str) -> Column:
        """The evaluation times in [begin, stop) at which the sample has the role."""
        low, high = F.greatest(F.ceil(begin / step), lowest), F.least(F.ceil(stop / step) - 1, highest)
        return F.when(low <= high, F.transform(F.sequence(low, high), lambda s: F.struct(s.alias("step"), F.lit(role).alias("role"))))

    newest = steps(F.col("at"), F.least(reach, F.coalesce("after", reach)), "last")
    oldest = steps(F.greatest(F.col("at"), F.coalesce(F.col("before") + F.col("range_s") * MICROS, F.col("at"))), reach, "first")
    nothing = F.array().cast("array<struct<step: bigint, role: string>>")
    oldest = F.when(F.col("function").isin("rate", "in a day"), oldest)
    rows = rows.select("*", F.inline(F.concat(F.coalesce(newest, nothing), F.coalesce(oldest, nothing))))

    kept = ("at", "before", "value", "grown", "base", "total", "n", "x", "y", "sx", "sy", "sxx", "sxy")
    ends = [F.max(F.when(F.col("role") == role, F.struct(*kept))).alias(role) for role in ("first", "last")]
    found = rows.groupBy("metric", "labels", "day", "function", "range_s", "step").agg(*ends)
    first, last = F.col("first"), F.col("last")
    rate = F.when(last["at"] > first["at"], (last["total"] - first["total"]) / ((last["at"] - first["at"]) / MICROS))
    in_range = last["before"] > F.col("step") * step - F.col("range_s") * MICROS
    instant = F.when(in_range, last["grown"] / ((last["at"] - last["before"]) / MICROS))
    own = {"n": F.lit(1.0), "sx": first["x"], "sy": first["y"], "sxx": first["x"] * first["x"], "sxy": first["x"] * first["y"]}
    n, sx, sy, sxx, sxy = (last[name] - first[name] + term for name, term in own.items())
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    ahead = (F.col("step") * STEP_S - F.col("day") * DAY_S) + DAY_S
    line = F.when(last["at"] > first["at"], last["base"] + sy / n + slope * (ahead - sx / n))
    value = F.when(F.col("function") == "rate", rate).when(F.col("function") == "instant rate", instant).when(F.col("function") == "latest", last["value"]).otherwise(line)
    return found.select("metric", "labels", "function", "range_s", "step", value.alias("value")).where("value is not null")


def rule_conditions(samples: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """(rule, severity, hold_s, series, step, holds): each rule's condition for every series that it can be tested on.

    Times run from ``start_s`` to ``end_s``, both included, in seconds since 1970, and ``step`` counts them from there. A
    fraction without anything under its line has no value; one with nothing above it is zero. The rows are laid out by rule
    and series in as many tasks as there are lots of ``TASK_SAMPLES``, so that a task's memory doesn't grow with the table.
    """
    tasks = samples.where(F.col("metric").isin([use.metric for use in USES])).count() // TASK_SAMPLES + 1

    def entry(use: Use) -> Column:
        own = (F.col("metric") == use.metric) & (F.col("function") == use.function) & (F.col("range_s") == use.range_s)
        if use.only:
            own = own & F.coalesce(label(use.only[0]) == use.only[1], F.lit(False))
        found = F.regexp_extract_all("labels", F.lit(f"({LABEL_PATTERN})"), 1)
        kept = F.filter(found, lambda part: ~part.startswith(f"{use.dropped}=")) if use.dropped else found
        return F.when(own, F.struct(F.lit(use.signal).alias("signal"), F.array_join(kept, ",").alias("series"), F.lit(use.below).alias("below")))

    rows = _functions(samples, start_s, end_s, tasks).select("step", "value", F.inline(F.array_compact(F.array(*map(entry, USES)))))
    rows = rows.repartition(tasks, "signal", "series", "step")
    above = F.when(~F.col("below"), F.col("value"))
    sides = rows.groupBy("signal", "series", "step").agg(F.sum(above).alias("above"), F.avg(above).alias("mean"), F.sum(F.when(F.col("below"), F.col("value"))).alias("under"))
    fraction = F.try_divide(F.coalesce("above", F.lit(0.0)), "under")
    fractions = sorted({use.signal for use in USES if use.below})
    value = F.when(F.col("signal").isin(fractions), fraction).when(F.col("signal").isin(list(MEANS)), F.col("mean")).otherwise(F.col("above"))
    rules = samples.sparkSession.createDataFrame(list(RULES), "rule string, severity string, signal string, comparison string, threshold double, hold_s long")
    tested = sides.select("signal", "series", "step", value.alias("value")).where("value is not null").join(F.broadcast(rules), "signal")
    holds = F.when(F.col("comparison") == ">", F.col("value") > F.col("threshold")).when(F.col("comparison") == "<", F.col("value") < F.col("threshold"))
    holds = holds.otherwise(F.col("value") == F.col("threshold")).alias("holds")
    return tested.select("rule", "severity", "hold_s", "series", "step", holds).repartition(tasks, "rule", "series")


def rule_states(conditions: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """The conditions with ``state`` and, while one holds, the step at which it ``began`` to.

    A rule is pending once its condition holds for a series, and firing when it has held for ``hold_s``. A time at which
    it doesn't hold, or can't be tested, ends the run. ``running`` gives runs that were under way just before: the same
    columns, with the last step at which each was seen; so periods can be worked out one after the other.
    """
    series = Window.partitionBy("rule", "series", "holds").orderBy("step")
    # Within a run the step and the number of the row grow together.
    runs = conditions.withColumn("run", F.col("step") - F.row_number().over(series))
    runs = runs.withColumn("began", F.min("step").over(Window.partitionBy("rule", "series", "holds", "run")))
    if running is not None:
        # Joined, not added to the rows, which stay in their tasks.
        carried = running.select("rule", "series", (F.col("step") + 1).alias("next"), F.col("began").alias("carried"))
        runs = runs.join(carried, ["rule", "series"], "left")
        runs = runs.withColumn("began", F.when(F.col("began") == F.col("next"), F.col("carried")).otherwise(F.col("began")))
    runs = runs.withColumn("began", F.when(F.col("holds"), F.col("began")))
    firing = (F.col("step") - F.col("began")) * STEP_S >= F.col("hold_s")
    state = F.when(~F.col("holds"), "inactive").when(firing, "firing").otherwise("pending")
    return runs.select("rule", "severity", "hold_s", "series", "step", state.alias("state"), "began")
