"""Service history over releases, and map tiles, against plain Python versions."""

import itertools
import os
import random

import pytest

from blockrate.plans import history, tiles
from blockrate.sources.availability import load_offers
from blockrate.sources.census import read_census_blocks
from tests.helpers import feature_line, tier

LEVELS = "block_geoid string, location_id string, level int"


def made_up_releases():
    """Levels of some locations that come, change, go and return."""
    rng = random.Random(3)
    places = [(f"44{b}", str(n)) for b in range(4) for n in range(12)]
    return [{p: rng.randint(0, 2) for p in places if rng.random() < 0.8} for _ in range(5)]


def expected_runs(releases):
    runs = []
    for place in set().union(*releases):
        levels = [(i, r.get(place)) for i, r in enumerate(releases, 1)]
        for level, run in itertools.groupby(levels, key=lambda x: x[1]):
            run = [i for i, _ in run]
            if level is not None:
                runs.append((*place, run[0], run[-1], level))
    return sorted(runs)


def table(spark, levels):
    return spark.createDataFrame([(*p, level) for p, level in levels.items()], LEVELS)


def runs_of(df):
    return sorted(map(tuple, df.collect()))


def test_history_survives_stops_and_repeats(spark, scratch, monkeypatch):
    releases = made_up_releases()
    for i, levels in enumerate(releases, 1):
        if i == 3:
            def stopped(*_):
                raise OSError("stopped")

            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(history, "write_text", stopped)
                history.load_release(spark, scratch, i, table(spark, levels))
            assert runs_of(history.read_history(spark, scratch)) == expected_runs(releases[:2])
        loaded = history.load_release(spark, scratch, i, table(spark, levels))
        assert runs_of(loaded) == expected_runs(releases[:i])
    again = history.load_release(spark, scratch, 5, table(spark, releases[4]))
    assert runs_of(again) == expected_runs(releases)
    for i, levels in enumerate(releases, 1):
        assert runs_of(history.levels_at(again, i)) == sorted((*p, level) for p, level in levels.items())
    corrected = history.load_release(spark, scratch, 5, table(spark, releases[0]))
    assert runs_of(corrected) == expected_runs([*releases[:4], releases[0]])
    with pytest.raises(ValueError, match="release 2 is older"):
        history.load_release(spark, scratch, 2, table(spark, releases[1]))


def test_published_levels(spark):
    def brand(*tiers):
        return {"B": {"Holding_Company": None, "R": list(tiers), "B": []}}

    lines = [feature_line("44a", {"Cable": brand(tier(25, 3, "1", ["1", ""]), tier(5, 1, "1", ["2"])),
                                  "Fiber": brand(tier(100, 20, "1", ["1"]), tier(100, 20, "0", ["3"])),
                                  "GeoSat": brand(tier(100, 20, "1", ["4"]))}),
             feature_line("44a", {"Cable": brand(tier(100, 20, "1", ["9"]))}), "[]", '{"cut']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                               "layer_file string, line_number bigint, feature string")
    assert runs_of(history.published_levels(df)) == [("44a", "1", 2), ("44a", "2", 0), ("44a", "3", 0)]


def test_history_gives_back_the_filed_levels(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = history.location_service_history(spark, folder)
    filed = history.filed_levels(load_offers(spark, folder), read_census_blocks(spark, folder))
    levels = runs_of(history.levels_at(found, 3))
    assert levels and levels == runs_of(filed)


def test_one_tile_is_read_alone(spark, scratch):
    path = os.path.join(scratch, "tiles")
    boxes = [("a", -71.4, 41.8, -71.3, 41.9), ("b", 10.0, -20.0, 10.0, -20.0), ("c", None, None, None, None)]
    blocks = spark.createDataFrame(boxes, "block_geoid string, min_lon double, min_lat double, "
                                          "max_lon double, max_lat double")
    found = tiles.write_tiles(blocks, path, [0, 1, 10]).collect()
    assert {(r.x, r.y) for r in found if r.zoom == 0} == {(0, 0)}
    assert {(r.block_geoid, r.x, r.y) for r in found if r.zoom == 1} == {("a", 0, 0), ("b", 1, 1)}
    assert {(r.x, r.y) for r in found if r.zoom == 10 and r.block_geoid == "a"} == {(308, 380), (309, 380)}
    assert [r.block_geoid for r in tiles.read_tile(spark, path, 1, 1, 1).collect()] == ["b"]
