"""Alert rules: range functions, states of single series, and the stream against the batch job. All samples are made up."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratoflow.operators import alert_rules
from stratoflow.operators.alert_rules import RULES, STEP_S, USES, rule_conditions, rule_states
from stratoflow.plans.alerts import shown
from stratoflow.streaming import jobs
from stratoflow.streaming.alerts import alert_writer, stored_states
from tests.compare import spark_rows

START = 1_717_372_800
SAMPLE = "metric string, labels string, ts timestamp, value double"


def at(second):
    return dt.datetime.fromtimestamp(START + second, dt.timezone.utc)


def series(metric, labels, values, every=15, first=0):
    return [(metric, labels, at(first + every * i), float(v)) for i, v in enumerate(values) if v is not None]


def states(spark, rows, seconds):
    found = shown(rule_states(rule_conditions(spark.createDataFrame(rows, SAMPLE), START, START + seconds))).collect()
    out = defaultdict(str)
    for r in sorted(found, key=lambda r: r.ts):
        out[r.rule, r.series] += r.state[0]
    return dict(out)


def test_every_rule_has_a_signal():
    assert len({r[0] for r in RULES}) == len(RULES) == 29
    assert {r[2] for r in RULES} == {use.signal for use in USES}


def test_a_gauge_is_inactive_pending_then_firing_for_each_series(spark):
    rows = series("weather_active_workers", '{instance="a"}', [3] * 4 + [0] * 40) + series("weather_active_workers", '{instance="b"}', [3] * 44)
    found = states(spark, rows, 600)
    assert found["NoActiveWorkers", 'instance="a"'] == "ii" + "p" * 10 + "f" * 9
    assert set(found["NoActiveWorkers", 'instance="b"']) == {"i"}


def test_a_gap_in_the_samples_ends_a_run(spark):
    rows = series("up", '{instance="r",job="redis"}', [0] * 9) + series("up", '{instance="r",job="redis"}', [0] * 9, first=900)
    found = states(spark, rows, 1020)
    # The last sample before the gap counts for five minutes more.
    assert found["RedisDown", 'instance="r",job="redis"'] == "pp" + "f" * 12 + "pp" + "f" * 3
    assert ("PrometheusDown", 'instance="r",job="redis"') not in found


def test_shares_are_taken_within_a_series_and_idle_tasks_show(spark):
    def tasks(name, ok, bad):
        own = f'instance="a",status="{{}}",task_name="{name}"'
        return series("weather_task_total", "{%s}" % own.format("success"), ok) + series("weather_task_total", "{%s}" % own.format("failure"), bad)

    rows = tasks("good", range(0, 800, 10), [5] * 80) + tasks("bad", range(0, 80), range(0, 160, 2))
    found = states(spark, rows, 1200)
    assert set(found["CriticalTaskFailureRate", 'instance="a",task_name="good"']) == {"i"}
    assert found["CriticalTaskFailureRate", 'instance="a",task_name="bad"'].endswith("fff")
    assert found["NoTasksExecuting", 'instance="a",status="failure",task_name="good"'].endswith("fff")
    assert set(found["NoTasksExecuting", 'instance="a",status="success",task_name="good"']) == {"i"}


def test_rules_without_shipped_samples_are_evaluated(spark):
    rows = series("redis_connected_clients", "{}", [500] * 60) + series("node_network_transmit_errs_total", "{}", range(0, 60_000, 1000))
    rows += series("weather_download_duration_seconds_sum", "{}", range(0, 60_000, 1000)) + series("weather_download_duration_seconds_count", "{}", range(60))
    found = states(spark, rows, 885)
    assert all(found[rule, ""].endswith("f") for rule in ("RedisHighConnections", "HighNetworkErrors", "SlowDownloads"))


def test_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    rows = [r for i in range(40) for r in series("weather_active_workers", f'{{instance="{i}"}}', [0] * 25)]
    monkeypatch.setattr(alert_rules, "TASK_SAMPLES", 100, raising=False)
    found = rule_states(rule_conditions(spark.createDataFrame(rows, SAMPLE), START, START + 360))
    in_tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == 40 * 2 * 13 and max(in_tasks) < sum(in_tasks) / 3


def test_the_stream_equals_the_batch_job_over_batches_a_restart_and_a_gap(spark, tmp_path):
    rows = series("weather_active_workers", '{instance="a"}', [3] * 8 + [0] * 60 + [None] * 40 + [0] * 60)
    rows += series("weather_errors_total", '{instance="a"}', range(0, 168 * 40, 40)) + series("weather_queue_depth", "{}", [900] * 168)
    landing, folder, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for first in (0, 700, 730, 1500):
        end = {0: 700, 700: 730, 730: 1500, 1500: 9999}[first]
        part = [r for r in rows if at(first) <= r[2] < at(end)]
        spark.createDataFrame(part, SAMPLE).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.folder_stream(spark, landing, SAMPLE)
        jobs.run_available(stream.writeStream.foreachBatch(alert_writer(folder)), checkpoint)
    last = (START + 167 * 15 - 120) // STEP_S * STEP_S
    batch = shown(rule_states(rule_conditions(spark.createDataFrame(rows, SAMPLE), START, last)))
    found = stored_states(spark, folder)
    assert sorted(spark_rows(found)) == sorted(spark_rows(batch)) and found.where("state = 'firing'").count() > 0
    done = spark.read.parquet(f"{folder}/progress").count()
    alert_writer(folder)(spark.createDataFrame([r for r in rows if r[2] >= at(1500)], SAMPLE), done - 1)
    assert sorted(spark_rows(stored_states(spark, folder))) == sorted(spark_rows(batch))


def test_the_stream_spreads_each_batch_over_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alert_rules, "TASK_SAMPLES", 100, raising=False)
    rows = [r for i in range(20) for r in series("weather_active_workers", f'{{instance="{i}"}}', [0] * 60)]
    write = alert_writer(str(tmp_path))
    for batch, (first, end) in enumerate(((0, 450), (450, 900))):
        write(spark.createDataFrame([r for r in rows if at(first) <= r[2] < at(end)], SAMPLE), batch)
        assert len(list((tmp_path / "states" / f"batch={batch}").glob("*.parquet"))) > 3
    last = stored_states(spark, str(tmp_path)).where("rule = 'NoActiveWorkers'").groupBy("series").agg(F.max_by("state", "ts").alias("state"))
    assert [r.state for r in last.collect()] == ["firing"] * 20
