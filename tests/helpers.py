"""Builders of small input tables and result comparison for the tests."""

from __future__ import annotations

import json
import os

import duckdb
from pyspark.sql import types as T

from blockrate.sources.availability import FILING_SCHEMA

AVAILABILITY_SCHEMA = T.StructType(
    FILING_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
PROVIDERS_SCHEMA = T.StructType([
    T.StructField("provider_file", T.StringType()),
    T.StructField("row_seq", T.LongType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("holding_company", T.StringType()),
])
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
])
CENSUS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20", "NAME20", "MTFCC20", "UR20")]
    + [T.StructField("ALAND20", T.LongType()), T.StructField("AWATER20", T.LongType()),
       T.StructField("INTPTLAT20", T.StringType()), T.StructField("INTPTLON20", T.StringType()),
       T.StructField("HOUSING20", T.LongType()), T.StructField("POP20", T.LongType()),
       T.StructField("source_file", T.StringType()), T.StructField("geometry", GEOMETRY)]
)
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("layer_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("feature", T.StringType()),
])

RI_DIR = "USA_FCC-bdc/44_RI_Rhode_Island"
SQUARE = {"type": "Polygon",
          "polygons": [[[[-71.4, 41.8], [-71.3, 41.8], [-71.3, 41.9], [-71.4, 41.9], [-71.4, 41.8]]]]}


def offer(location, brand="Brand A", provider="100001", tech=40, down=100, up=20, latency=1,
          cls="R", block="440010302002017", path=None, tech_word="Cable", ext="csv"):
    """One availability row as a tuple in table column order."""
    path = path or f"{RI_DIR}/bdc_44_{tech_word}_fixed_broadband.{ext}"
    return ("0000000001", provider, brand, location, tech, down, up, latency, cls, "RI",
            block, None, path)


def block(geoid, housing=10, geometry=None):
    st = geoid[:2]
    return (geoid, st, geoid[2:5], geoid[5:11], geoid[11:15], f"Block {geoid[11:15]}", "G5040",
            "U", 1000, 0, "+41.8", "-071.3", housing, 20,
            f"USA_Census/{st}_RI_Rhode_Island/tl_{st}_tabblock20.shp", geometry or SQUARE)


def write_tables(spark, folder, availability=(), providers=(), census=(), published=()):
    """Write the given rows as the four staged Parquet tables under ``folder``."""
    for name, rows, schema in (
        ("availability", availability, AVAILABILITY_SCHEMA),
        ("providers", providers, PROVIDERS_SCHEMA),
        ("census_blocks", census, CENSUS_SCHEMA),
        ("published_features", published, PUBLISHED_SCHEMA),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in ("availability", "providers", "census_blocks", "published_features"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                    if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def feature_line(block_geoid, techs, housing=10):
    """A published feature line (JSON text) with the given technology objects."""
    props = {"block_geoid": block_geoid}
    for name in ("Copper", "Cable", "Fiber", "GeoSat", "NGeoSt", "UnlFWA", "LicFWA", "LBRFWA",
                 "Other"):
        props[name] = techs.get(name)
    props["HOUSING20"] = housing
    return json.dumps({"type": "Feature", "id": block_geoid, "properties": props,
                       "geometry": {"type": "Polygon", "coordinates": SQUARE["polygons"][0]}})


def tier(down, up, latency, ids):
    return {"max_Adv_DL_speed": str(down), "max_Adv_UL_speed": str(up),
            "low_latency": latency, "Served_Location": ",".join(ids)}
