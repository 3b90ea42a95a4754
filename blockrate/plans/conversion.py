"""Converts finished GeoJSON layers into map layers that are quick to read.

A finished layer is one large FeatureCollection document.  Its map layer is a Parquet table
with one row per feature: the properties as columns, nested technologies as JSON text, and
the outline as well-known binary.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockrate.functions.constants import SRID, TECH_NAMES
from blockrate.functions.wkb import outline_wkb
from blockrate.sources.census import outline_bounds, outline_counts
from blockrate.sources.feature_collections import read_feature_collections

# Members with an object or a list as value are kept as their JSON text.
PLAIN_FEATURE = T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]))])
POLYGON = "array<array<array<double>>>"


def outline(geometry: Column) -> Column:
    """A GeoJSON geometry as ``{type, polygons}``; null for other types than polygons."""
    kind, text = geometry["type"], geometry["coordinates"]
    polygons = F.when(kind == "Polygon", F.array(F.from_json(text, POLYGON))).when(
        kind == "MultiPolygon", F.from_json(text, f"array<{POLYGON}>"))
    return F.when(polygons.isNotNull(), F.struct(kind.alias("type"), polygons.alias("polygons")))


def map_layer(features: DataFrame, properties: list[str]) -> DataFrame:
    """Features (layer_file, line_number, feature) as rows of a map layer."""
    parsed = features.withColumn("f", F.from_json("feature", PLAIN_FEATURE))
    return parsed.select(
        "layer_file", F.col("line_number").alias("position"),
        *(F.col("f.properties")[name].alias(name) for name in properties),
        F.col("f.geometry.type").alias("geometry_type"), outline(F.col("f.geometry")).alias("outline"))


def property_names(features: DataFrame) -> list[str]:
    """The names of all properties that occur, which become columns."""
    names = features.select(F.explode(F.json_object_keys(
        F.get_json_object("feature", "$.properties"))).alias("name")).distinct()
    return sorted(row.name for row in names.collect())


def convert_collections(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write a map layer for each FeatureCollection document below ``path``.

    The layers are written to ``out_dir``, partitioned by document name.  Returns one row per
    feature with its place, its main values and the bounds of its outline.
    """
    features = read_feature_collections(spark, path)
    layer = map_layer(features, property_names(features))
    shape = F.col("outline")
    written = layer.select(
        "*", *outline_counts(shape), *outline_bounds(shape), outline_wkb(shape).alias("geometry"),
        F.lit(SRID).alias("srid"), F.element_at(F.split("layer_file", "/"), -1).alias("layer"))
    written.drop("outline").write.partitionBy("layer").parquet(out_dir)
    stored = spark.read.schema(written.drop("outline").schema).parquet(out_dir)
    filled = [F.when(F.size(F.json_object_keys(name)) > 0, 1).otherwise(0)
              for name in TECH_NAMES if name in stored.columns]
    return stored.select(
        "layer_file", "position", "block_geoid", F.col("HOUSING20").cast("bigint").alias("housing20"),
        sum(filled, F.lit(0)).alias("technologies"), "geometry_type",
        F.when(F.col("geometry").isNotNull(), F.col("points")).alias("points"),
        "min_lon", "min_lat", "max_lon", "max_lat")
