import pytest

from stratoflow.plans import ingestion as ing
from tests.compare import assert_same, duck

CASES = [
    (ing.source_status, ing.SOURCE_STATUS_SQL),
    (ing.ingest_summary, ing.INGEST_SUMMARY_SQL),
    (ing.failure_alerts, ing.FAILURE_ALERTS_SQL),
    (ing.source_staleness, ing.SOURCE_STALENESS_SQL),
    (ing.recent_errors, ing.RECENT_ERRORS_SQL),
    (ing.recent_events, ing.RECENT_EVENTS_SQL),
    (ing.ingest_run_results, ing.INGEST_RUN_RESULTS_SQL),
    (ing.latest_by_source, ing.LATEST_BY_SOURCE_SQL),
    (ing.stage_timings, ing.STAGE_TIMINGS_SQL),
    (ing.event_counters, ing.EVENT_COUNTERS_SQL),
    (ing.event_histograms, ing.EVENT_HISTOGRAMS_SQL),
    (ing.threshold_bands, ing.THRESHOLD_BANDS_SQL),
    (ing.source_overview, ing.SOURCE_OVERVIEW_SQL),
    (ing.output_location, ing.OUTPUT_LOCATION_SQL),
    (ing.cycle_times, ing.CYCLE_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)
