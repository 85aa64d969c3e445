"""Jobs that read stored forecasts at places: answers to point requests, and scores against station reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.functions.units import kelvin_to_fahrenheit, mps_to_mph
from stratoflow.functions.values import is_infinite, nan_to_null, normalize_station
from stratoflow.operators.nearest import field_grids, nearest_places, sent
from stratoflow.operators.requests import validate_locations
from stratoflow.plans.observations import STATION_SERIES_SQL, latest_reports
from stratoflow.session import checkpoint_root
from stratoflow.tables import read_table

FORECAST_HOURS = 24
TEMPERATURE, WIND_EAST, WIND_NORTH, RAIN = ("TMP", "2 m above ground"), ("UGRD", "10 m above ground"), ("VGRD", "10 m above ground"), ("APCP", "surface")
FIELD = ["model", "cycle_time", "forecast_hour", "variable", "level"]
PLACE = ["grid", "row", "col"]
#: Stored cells that one task gathers by place and hour, on average. They need much more memory there than on the way.
TASK_CELLS = 200_000


def _is(variable: tuple[str, str]) -> Column:
    return (F.col("variable") == variable[0]) & (F.col("level") == variable[1])


def values_near(cells: DataFrame, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where to look up forecasts for each of the points, and what is stored there.

    The first table has each point's nearest cell in every grid: point, PLACE and distance_km. The second has one row for
    each of these cells and each hour forecast there: PLACE, ``valid`` (time) and ``values``, an array with the model,
    cycle_time, forecast_hour, variable, level and value of all fields. Missing values are left out, copies count once.
    Joined by place and hour they give what is asked for, while all fields at all points could be any number of rows.
    """
    fields, places = field_grids(cells, FIELD)
    checkpoint_root(cells.sparkSession)
    chosen = nearest_places(points, places).checkpoint()
    valid = F.timestamp_seconds(F.unix_seconds("cycle_time") + F.col("forecast_hour") * 3600).alias("valid")
    held = cells.select(*FIELD, valid, "row", "col", nan_to_null("value").alias("value")).where("value is not null")
    held = held.join(fields, FIELD).join(sent(chosen.select(*PLACE).distinct().checkpoint()), PLACE, "left_semi")
    held = held.repartition(cells.count() // TASK_CELLS + 1, *PLACE, "valid")
    return chosen, held.groupBy(*PLACE, "valid").agg(F.collect_set(F.struct(*FIELD, "value")).alias("values"))


def answer_points(requests: DataFrame, cells: DataFrame, hours: int = FORECAST_HOURS) -> DataFrame:
    """Current conditions and an hourly forecast for every valid point request, one row per request and hour.

    Hour 0 is the hour in which the request came and stands for current conditions. Each value comes from the nearest
    cell of the models that have one for that hour, and there from the newest cycle begun when the request came; so a
    regional model answers near its cells and a global one takes over beyond its last lead hour. What no such cycle
    holds is null. ``model``, ``cycle_time`` and ``distance_km`` tell where the temperature comes from. Rejected requests
    give no rows.
    """
    asked = validate_locations(requests.where("kind = 'forecast'")).where("reason is null")
    asked = asked.select("request_id", "location", "ts", F.struct("lat_value", "lon_value").alias("point"))
    points = asked.select("point", F.col("point.lat_value").alias("lat"), F.col("point.lon_value").alias("lon")).distinct()
    wanted = asked.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
    wanted = wanted.withColumn("valid", F.timestamp_seconds(F.unix_seconds(F.date_trunc("hour", "ts")) + F.col("hour") * 3600))
    chosen, values = values_near(cells.where(_is(TEMPERATURE) | _is(WIND_EAST) | _is(WIND_NORTH) | _is(RAIN)), points)
    found = wanted.join(chosen, "point", "left").join(values, [*PLACE, "valid"], "left")

    def best(variable: tuple[str, str]) -> Column:
        """The nearest, then newest value known at the time of the request."""
        fit = F.filter("values", lambda v: (v.variable == variable[0]) & (v.level == variable[1]) & (v.cycle_time <= F.col("ts")))
        near = (-F.col("distance_km")).alias("near")
        return F.array_max(F.transform(fit, lambda v: F.struct(near, v.cycle_time.alias("begun"), v.model.alias("model"), v.value.alias("value"))))

    # Each grid's best first, so that the rows sorted for grouping don't carry the arrays.
    wish = {"source": TEMPERATURE, "east": WIND_EAST, "north": WIND_NORTH, "rain": RAIN}
    request = ["request_id", "location", "point", "hour", "valid"]
    found = found.select(*request, *(best(variable).alias(name) for name, variable in wish.items()))
    picked = found.groupBy(*request).agg(*(F.max(name).alias(name) for name in wish))
    picked = picked.withColumns({"kelvin": F.col("source.value"), "east": F.col("east.value"), "north": F.col("north.value")})
    # The direction that the wind blows from, clockwise from north.
    direction = F.pmod(F.degrees(F.atan2(-F.col("east"), -F.col("north"))), F.lit(360.0))
    return picked.select(
        "request_id",
        "location",
        F.col("point.lat_value").alias("lat"),
        F.col("point.lon_value").alias("lon"),
        "hour",
        F.col("valid").alias("valid_time"),
        kelvin_to_fahrenheit(F.col("kelvin")).alias("temperature_f"),
        mps_to_mph(F.sqrt(F.col("east") ** 2 + F.col("north") ** 2)).alias("wind_mph"),
        direction.alias("wind_from_deg"),
        F.col("rain.value").alias("precipitation_mm"),
        F.col("source.model").alias("model"),
        F.col("source.begun").alias("cycle_time"),
        (-F.col("source.near")).alias("distance_km"),
    )


def point_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is the weather at each requested point, now and over the next 24 hours?"""
    return answer_points(read_table(spark, tables_dir, "served_requests"), read_table(spark, tables_dir, "served_cells"))


def station_positions(stations: DataFrame) -> DataFrame:
    """(station, lat, lon) of the weather stations that are listed at one position only."""
    located = stations.where("network = 'ASOS' and lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")
    places = located.groupBy(normalize_station("station").alias("station")).agg(F.collect_set(F.struct("lat", "lon")).alias("places"))
    return places.where(F.size("places") == 1).select("station", F.col("places")[0]["lat"].alias("lat"), F.col("places")[0]["lon"].alias("lon"))


def forecast_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far off are the 2 m temperature forecasts of each model and lead hour, in degrees Fahrenheit?

    Each report is compared, at the full hour nearest to it, with every forecast for that hour at its nearest cell.
    """
    observed = latest_reports(spark, tables_dir).where(nan_to_null("temperature").isNotNull() & ~is_infinite(F.col("temperature")))
    hour = F.timestamp_seconds(F.floor((F.unix_micros("ts") + 1_800_000_000) / 3_600_000_000) * 3600).alias("valid")
    observed = observed.select(F.col("station").alias("point"), hour, "temperature")
    points = station_positions(read_table(spark, tables_dir, "stations")).withColumnRenamed("station", "point")
    chosen, values = values_near(read_table(spark, tables_dir, "served_cells").where(_is(TEMPERATURE)), points)
    forecasts = observed.join(chosen, "point").join(values, [*PLACE, "valid"]).select("temperature", F.inline("values"))
    error = kelvin_to_fahrenheit(F.col("value")) - F.col("temperature")
    scored = forecasts.select("model", "forecast_hour", error.alias("error"))
    return scored.groupBy("model", "forecast_hour").agg(
        F.count("*").alias("pairs"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


# DuckDB statement of the same result, comparing each station with every cell of a field.
FORECAST_VERIFICATION_SQL = (
    STATION_SERIES_SQL
    + """, placed AS (
  SELECT CASE WHEN upper(trim(station)) LIKE 'K%' OR upper(trim(station)) LIKE 'P%' THEN upper(trim(station)) ELSE 'K' || upper(trim(station)) END AS station,
         lat, lon
  FROM stations WHERE network = 'ASOS' AND lat IS NOT NULL AND lon IS NOT NULL AND lat::VARCHAR NOT IN ('nan', '-nan') AND lon::VARCHAR NOT IN ('nan', '-nan')
), positions AS (
  SELECT station, min(lat) AS lat, min(lon) AS lon FROM placed GROUP BY station HAVING count(DISTINCT (lat, lon)) = 1
), fields AS (
  SELECT DISTINCT model, cycle_time, forecast_hour, row, col, lat, lon, value FROM served_cells WHERE variable = 'TMP' AND level = '2 m above ground'
), near AS (
  SELECT p.station, f.model, f.forecast_hour, f.cycle_time + to_hours(f.forecast_hour) AS valid, f.value,
    row_number() OVER (PARTITION BY p.station, f.model, f.cycle_time, f.forecast_hour ORDER BY
      round(pow(sin(radians(f.lat - p.lat) / 2), 2) + cos(radians(f.lat)) * cos(radians(p.lat)) * pow(sin(radians(f.lon - p.lon) / 2), 2), 14), f.row, f.col) AS place
  FROM positions p CROSS JOIN fields f
), seen AS (
  SELECT station, temperature, date_trunc('hour', ts + INTERVAL 30 MINUTE) AS valid FROM series
  WHERE temperature IS NOT NULL AND temperature::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf')
), errors AS (
  SELECT model, forecast_hour, (value - 273.15) * 9 / 5 + 32 - temperature AS error
  FROM seen JOIN near USING (station, valid) WHERE place = 1 AND value IS NOT NULL AND value::VARCHAR NOT IN ('nan', '-nan')
)
SELECT model, forecast_hour, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY model, forecast_hour"""
)
