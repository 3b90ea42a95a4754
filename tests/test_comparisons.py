"""Neighbouring blocks, releases and converted layers against plain Python versions."""

import itertools
import json
import os
import random
import struct

import pytest

from blockrate.operators import neighbours, releases
from blockrate.plans.conversion import convert_collections
from tests.helpers import feature_line, tier

BOX = "state_fips string, block_geoid string, total_unserved bigint, min_lon double, min_lat double, " \
      "max_lon double, max_lat double"


def made_up_boxes():
    """Boxes of very different sizes, some a hair's breadth apart, in two states."""
    rng = random.Random(1)
    boxes = []
    for i in range(300):
        size = rng.choice([0.0005, 0.002, 0.002, 0.01, 0.3 if i % 50 == 0 else 0.004])
        x, y = rng.randrange(0, 300) / 1000, rng.randrange(-150, 150) / 1000
        boxes.append((rng.choice(["01", "02"]), f"{i:015}", rng.randint(1, 9), x, y, x + size, y + size))
    # Steps that just reach the next box, which makes one long chain.
    return boxes + [("03", f"{i:015}", 1, i * 0.002, 0.0, i * 0.002 + 0.001, 0.001) for i in range(40)]


def test_areas_match_all_pairs(spark):
    boxes = made_up_boxes()
    area = {b[:2]: b[1] for b in boxes}

    def near(a, b):
        gaps = [max(a[i] - b[i + 2], b[i] - a[i + 2], 0) for i in (3, 4)]
        return a[0] == b[0] and all(round(gap, 7) <= 0.001 for gap in gaps)

    links = [(a[:2], b[:2]) for a, b in itertools.combinations(boxes, 2) if near(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if area[a] != area[b]:
                area[a] = area[b] = min(area[a], area[b])
                changed = True
    found = neighbours.project_areas(spark.createDataFrame(boxes, BOX)).collect()
    assert {(r.state_fips, r.block_geoid): r.area_id for r in found} == area
    chain = next(r for r in found if r.state_fips == "03")
    assert (chain.area_blocks, chain.area_unserved) == (40, 40)


LINES = "layer_file string, line_number bigint, feature string"


def brand(*tiers):
    return {"B": {"Holding_Company": None, "R": list(tiers), "B": []}}


def test_release_diff_names_the_cause(spark):
    fast, slow, none = ((100, 20, "1"), (25, 3, "1"), (100, 20, "0"))
    old = [feature_line("44a", {"Cable": brand(tier(*slow, ["1", "2"])), "Fiber": brand(tier(*fast, ["3"]))}),
           feature_line("44b", {"Copper": brand(tier(*none, ["1"]))}),
           feature_line("44c", {"Cable": brand(tier(*fast, ["9"]))}), "[]", '{"cut'] + [
           feature_line("44a", {})]
    new = [feature_line("44a", {"Cable": brand(tier(*fast, ["1"]), tier(*slow, ["2"])),
                                "LicFWA": brand(tier(*fast, ["1"])), "GeoSat": brand(tier(*fast, ["2"]))}),
           feature_line("44b", {"Copper": brand(tier(*none, ["1", "5"]))})]
    tables = [spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], LINES)
              for lines in (old, new)]
    found = {r.block_geoid: tuple(r)[2:] for r in releases.layer_diff(*tables).collect()}
    assert found == {"44a": (1, 1, 2, 1, 7, 8, ["Cable", "Fiber", "LicFWA"]),
                     "44c": (1, 0, 0, 0, 9, 0, ["Cable"])}
    back = {r.block_geoid: tuple(r)[2:] for r in releases.layer_diff(*tables[::-1]).collect()}
    assert {b: row[-1] for b, row in back.items()} == {b: row[-1] for b, row in found.items()}


@pytest.mark.parametrize("cables", [[], {}, None, "none"])
def test_values_of_other_types_leave_their_line(spark, cables):
    line = feature_line("44a", {"Cable": cables, "Fiber": brand(tier(100, 20, "1", ["3"]))})
    lines = spark.createDataFrame([("f", 1, line)], LINES)
    diff = releases.layer_diff(lines.limit(0), lines).collect()
    assert [(r.new_served, r.technologies) for r in diff] == [(1, ["Fiber"])]


def test_converted_layers(spark, scratch):
    features = [json.loads(feature_line("44a", {"Cable": brand(tier(1, 1, "1", ["3"])), "Other": {}})),
                json.loads(feature_line("44b", {}, housing=None))]
    features[1]["geometry"] = None
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "44_RI_BB.geojson"), "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f)
    out = os.path.join(scratch, "out")
    first, second = convert_collections(spark, os.path.join(scratch, "in"), out).orderBy("position").collect()
    assert tuple(first)[1:] == (1, "44a", 10, 1, "Polygon", 5, -71.4, 41.8, -71.3, 41.9)
    assert tuple(second)[1:] == (2, "44b", None, 0, None, None, None, None, None, None)
    stored = spark.read.parquet(out).orderBy("position").collect()
    assert struct.unpack_from("<BIII", stored[0].geometry) == (1, 3, 1, 5) and stored[0].srid == 4269
    assert json.loads(stored[0].Cable) == features[0]["properties"]["Cable"]
