"""Readers for the input tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrace.schema import (
    AIRPORT_MERGES_SCHEMA,
    AIRPORTS_SCHEMA,
    ONTIME_RAW_SCHEMA,
    STATE_SHAPES_SCHEMA,
)
from aerotrace.sources.csv_lines import number_lines, ontime_fields, with_file


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_ontime(spark: SparkSession, path: str) -> DataFrame:
    """Raw on-time lines stored as Parquet: every field text, plus source."""
    return spark.read.schema(ONTIME_RAW_SCHEMA).parquet(path)


def read_ontime_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw on-time lines straight from monthly CSV files, as the stored table has
    them: header lines are rows, blank fields are ``''``, and ``src_file`` and
    ``src_line`` say where a line comes from."""
    return ontime_fields(number_lines(with_file(spark.read.text(paths)))).drop("n_fields")


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AIRPORTS_SCHEMA).parquet(path)


def read_state_shapes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SHAPES_SCHEMA).parquet(path)


def read_airport_merges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AIRPORT_MERGES_SCHEMA).parquet(path)


def load_ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ontime(spark, table_path(tables_dir, "ontime"))


def load_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_airports(spark, table_path(tables_dir, "airports"))


def load_state_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_state_shapes(spark, table_path(tables_dir, "state_shapes"))


def load_airport_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_airport_merges(spark, table_path(tables_dir, "airport_merges"))


def load_ontime_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files as stored text: ``file_name``, ``line_no``, ``line``."""
    return spark.read.schema("file_name string, line_no bigint, line string").parquet(
        table_path(tables_dir, "ontime_lines"))


def load_airport_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered GeoJSON files as stored text: ``file_name``, ``document``."""
    return spark.read.schema("file_name string, document string").parquet(
        table_path(tables_dir, "airport_files"))


# A character that no file holds: blank text is then not taken for a null.
NO_TEXT = "\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV file or folder with a header line, read with a declared schema.
    Text written by ``sinks.sink_csv`` comes back unchanged."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NO_TEXT)
        .option("multiLine", "true")
        .csv(path)
    )


def geojson_points(documents: DataFrame, document: str, properties: T.StructType) -> DataFrame:
    """One row per feature of the GeoJSON texts in column ``document``, each a
    FeatureCollection or a single Feature: its ``position`` in the collection from
    1, ``longitude``, ``latitude`` and ``properties``, beside the other columns.

    A null geometry gives null coordinates; a height is ignored.
    """
    feature = [
        T.StructField("geometry", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
        T.StructField("properties", properties),
    ]
    schema = T.StructType([T.StructField("features", T.ArrayType(T.StructType(feature))), *feature])
    parsed = F.from_json(document, schema)
    others = [name for name in documents.columns if name != document]
    single = F.array(F.struct(F.col("parsed.geometry"), F.col("parsed.properties")))
    rows = documents.select(*others, parsed.alias("parsed")).select(
        *others, F.posexplode(F.coalesce("parsed.features", single)).alias("place", "feature"))
    coordinates = F.col("feature.geometry.coordinates")
    return rows.select(
        *others, (F.col("place") + 1).alias("position"), F.get(coordinates, 0).alias("longitude"),
        F.get(coordinates, 1).alias("latitude"), F.col("feature.properties").alias("properties"))


def read_geojson_points(spark: SparkSession, path: str, properties: T.StructType,
                        whole_files: bool = False) -> DataFrame:
    """Point features as rows: ``longitude``, ``latitude`` and the declared
    ``properties`` fields.

    Reads one feature per line, as ``sinks.sink_geojson_points`` writes them, or
    with ``whole_files`` one document per file, as mapping tools export them.
    """
    text = spark.read.text(path, wholetext=whole_files)
    return geojson_points(text, "value", properties).select("longitude", "latitude", "properties.*")


def read_geojson_regions(spark: SparkSession, path: str, id_field: str = "region_id",
                         name_field: str = "name", postal_field: str = "postal") -> DataFrame:
    """Regions from a GeoJSON FeatureCollection file (one document, possibly
    spread over many lines) in the ``state_shapes`` layout: region_id, name,
    postal and the geometry as GeoJSON text.

    Each file is one document, so a file is read by one task; boundary
    files are small (tens of regions).
    """
    schema = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
            T.StructField("geometry", T.StringType()),
        ]))),
    ])
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    feature = doc.select(F.explode("features").alias("f"))
    return feature.select(
        F.col("f.properties").getItem(id_field).try_cast("bigint").alias("region_id"),
        F.col("f.properties").getItem(name_field).alias("name"),
        F.col("f.properties").getItem(postal_field).alias("postal"),
        F.col("f.geometry").alias("geometry"),
    )
