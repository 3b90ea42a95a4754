"""Collections read by many ranges give the same features as a JSON parser."""

import json
import os
import tracemalloc

import pytest

from blockrate.sources import feature_collections
from blockrate.sources.feature_collections import read_feature_collections


def made_up_collection():
    """Features whose texts hold brackets, quotes, backslashes and non-ASCII letters."""
    names = ["plain", 'a "quoted" {brace', "]}", "\\", "\\\\\" [", "é" * 9, "\\\"", ""]
    features = [{"type": "Feature", "id": str(i), "properties": {"brand": name, "list": [{}, [i]]},
                 "geometry": None} for i, name in enumerate(names * 3)]
    return {"crs": {"type": "name", "properties": {"name": "x{"}}, "bbox": [1, 2], "note": "fea\"tures",
            "features": features, "type": "FeatureCollection", "other": [{"a": 1}]}


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


@pytest.mark.parametrize("range_bytes", [7, 64, 1 << 20])
def test_features_at_range_borders(spark, scratch, range_bytes):
    collection = made_up_collection()
    write(scratch, "a.geojson", json.dumps(collection, ensure_ascii=False))
    write(scratch, "b.geojson", json.dumps(collection, indent=2))
    write(scratch, "none.geojson", '{"type": "FeatureCollection", "features": []}')
    rows = read_feature_collections(spark, scratch, range_bytes).collect()
    for name in "ab":
        own = sorted((r.line_number, r.feature) for r in rows if r.layer_file.endswith(f"{name}.geojson"))
        assert [n for n, _ in own] == list(range(1, 25))
        assert [json.loads(text) for _, text in own] == collection["features"]
    assert len(rows) == 48


@pytest.mark.parametrize("text", [
    json.dumps(made_up_collection())[:-30], '{"type": "Feature", "features": []}', "[]",
    '{"type": "FeatureCollection"}', '{"type": "FeatureCollection", "features": [{"a": "'])
def test_broken_documents_fail_by_name(spark, scratch, text):
    write(scratch, "broken.geojson", text)
    with pytest.raises(Exception, match="broken.geojson is no whole FeatureCollection"):
        read_feature_collections(spark, scratch, 50).collect()


def test_one_range_of_a_large_document_needs_little_memory(scratch):
    path = os.path.join(scratch, "large.geojson")
    with open(path, "w") as out:
        out.write('{"type":"FeatureCollection","features":[' + '{"name":"a"},' * 3_000_000 + "{}]}")
    tracemalloc.start()
    feature_collections._count_range(path, 0, min(feature_collections.RANGE_BYTES, os.path.getsize(path)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 256 << 20
