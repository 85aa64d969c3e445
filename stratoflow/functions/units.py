"""Display-unit conversions, with the constants and operation order the dashboards use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
KNOTS_PER_MPS = 1.94384
MPH_PER_MPS = 2.23694
INHG_PER_HPA = 0.02953


def kelvin_to_celsius(k: Column) -> Column:
    return k - F.lit(KELVIN_OFFSET)


def kelvin_to_fahrenheit(k: Column) -> Column:
    return (k - F.lit(KELVIN_OFFSET)) * F.lit(9) / F.lit(5) + F.lit(32)


def mps_to_knots(v: Column) -> Column:
    return v * F.lit(KNOTS_PER_MPS)


def mps_to_mph(v: Column) -> Column:
    return v * F.lit(MPH_PER_MPS)


def hpa_to_inhg(p: Column) -> Column:
    return p * F.lit(INHG_PER_HPA)


def fahrenheit_delta_from_celsius(c: float) -> float:
    """A temperature difference of c degrees Celsius expressed in Fahrenheit degrees."""
    return c * 9.0 / 5.0


def knots_from_mps(v: float) -> float:
    return v * KNOTS_PER_MPS


def inches_from_mm(v: float) -> float:
    return v / 25.4
