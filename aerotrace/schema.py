"""Declared schemas.  Nothing in the package infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one monthly on-time file line, in file order.  Every field is
# text as delivered; ``src_file`` / ``src_line`` record where the line came
# from (line 1 is the header).
ONTIME_TEXT_FIELDS = [
    "year", "quarter", "month", "day_of_month", "day_of_week", "fl_date",
    "unique_carrier", "airline_id", "carrier", "tail_num", "fl_num",
    "origin_airport_id", "origin", "origin_city_name", "origin_state_abr",
    "dest_airport_id", "dest", "dest_city_name", "dest_state_abr",
    "crs_dep_time", "dep_time", "dep_delay", "dep_delay_new", "dep_del15",
    "dep_time_blk", "taxi_out", "wheels_off", "wheels_on", "taxi_in",
    "crs_arr_time", "arr_time", "arr_delay", "arr_delay_new", "arr_del15",
    "arr_time_blk", "cancelled", "cancellation_code", "diverted",
    "crs_elapsed_time", "actual_elapsed_time", "air_time", "flights",
    "distance", "distance_group", "carrier_delay", "weather_delay",
    "nas_delay", "security_delay", "late_aircraft_delay",
]

ONTIME_RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ONTIME_TEXT_FIELDS]
    + [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_line", T.LongType(), True),
    ]
)

# The five arrival-delay causes, in the order the delay reports list them.
DELAY_CAUSES = [
    "nas_delay",
    "carrier_delay",
    "security_delay",
    "weather_delay",
    "late_aircraft_delay",
]

# Typed flight columns: name -> Spark type of the typed value.
FLIGHT_COLUMNS = {
    "fl_date": "date",
    "unique_carrier": "string",
    "fl_num": "int",
    "origin": "string",
    "carrier": "string",
    "airline_id": "int",
    "origin_airport_id": "int",
    "dest_airport_id": "int",
    "dest": "string",
    "origin_city_name": "string",
    "dest_city_name": "string",
    "dep_time_blk": "string",
    "dep_delay_new": "double",
    "dep_del15": "int",
    "arr_delay_new": "double",
    "arr_del15": "int",
    "carrier_delay": "int",
    "weather_delay": "int",
    "nas_delay": "int",
    "security_delay": "int",
    "late_aircraft_delay": "int",
    "src_file": "string",
    "src_line": "bigint",
}

# The identity of a flight across files and corrections.
FLIGHT_KEY = ["fl_date", "unique_carrier", "fl_num", "origin"]

# A source line's identity; repeated loads of a line share it.
LINE_KEY = ["src_file", "src_line"]

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_code", T.StringType(), True),
        T.StructField("airport_name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

STATE_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("postal", T.StringType(), True),
        T.StructField("geometry", T.StringType(), True),
    ]
)

AIRPORT_MERGES_SCHEMA = T.StructType(
    [
        T.StructField("keep_code", T.StringType(), True),
        T.StructField("merge_code", T.StringType(), True),
    ]
)
