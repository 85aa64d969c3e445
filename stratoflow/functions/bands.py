"""Dashboard threshold grading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Success-rate panel: red below 90 %, yellow below 95 %, green from 95 %.
SUCCESS_RATE_BANDS = ((90.0, "red"), (95.0, "yellow"))
SUCCESS_RATE_TOP_BAND = "green"


def grade(value: Column, bands=SUCCESS_RATE_BANDS, top: str = SUCCESS_RATE_TOP_BAND) -> Column:
    """Grade by lower bounds: the first band whose bound the value is below; NULL stays NULL."""
    expr = None
    for bound, name in bands:
        expr = F.when(value < bound, name) if expr is None else expr.when(value < bound, name)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(top))
