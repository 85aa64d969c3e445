"""Forecast cycle arithmetic: which cycle is current and when the next one is due."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GFS_PUBLISH_DELAY_MINUTES = 4 * 60 + 30
HRRR_DUE_MINUTES = 105


def gfs_current_cycle(ts: Column) -> Column:
    """Two-digit GFS cycle the scheduler picks for a time: hour under 5 gives 00, under 11 06, under 17 12, else 18."""
    h = F.hour(ts)
    return F.when(h < 5, "00").when(h < 11, "06").when(h < 17, "12").otherwise("18")


def hrrr_current_cycle(ts: Column) -> Column:
    return F.date_format(ts, "HH")


def next_gfs_due(ts: Column) -> Column:
    """First of 00, 06, 12, 18 UTC strictly after the start of the hour, plus 4 h 30 min."""
    hours = (F.floor(F.hour(ts) / 6) + 1) * 6
    return F.date_trunc("day", ts) + F.make_dt_interval(F.lit(0), hours.cast("int"), F.lit(GFS_PUBLISH_DELAY_MINUTES))


def next_hrrr_due(ts: Column) -> Column:
    """Start of the next hour plus 45 minutes, i.e. start of this hour plus 105 minutes."""
    return F.date_trunc("hour", ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(HRRR_DUE_MINUTES))
