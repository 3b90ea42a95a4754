"""Raw deliveries as table rows: readers, completeness, and what a failure leaves behind."""

import csv
import io
import os
import zipfile

import pytest
from blockrate.sources.availability import FILING_COLUMNS
from blockrate.storage import fs_for, replacing

FILES = "file_path string, content binary"
STATE = "44_RI_Rhode_Island"
NAME = "bdc_44_Cable_fixed_broadband"
# Made-up offers, with quotes, a comma, a brand called NA and a block id that lost its zero.
OFFERS = [
    ("0000000001", "100001", 'Acme, "Fast"', "1001", 40, 100, 20, 1, "R", "RI", "440010001001000", None),
    ("0000000001", "100001", "NA", "0102", 40, 25, 3, 0, "X", "RI", "40010001001001", "88")]


def filing(offers=OFFERS, columns=FILING_COLUMNS, end="\n"):
    text = io.StringIO()
    lines = csv.DictWriter(text, columns, lineterminator=end)
    lines.writeheader()
    lines.writerows(dict(zip(FILING_COLUMNS, offer)) for offer in offers)
    return text.getvalue().encode()


def zipped(**members):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, data in members.items():
            archive.writestr(name.replace("_dot_", "."), data)
    return content.getvalue()


def staged(spark, folder, files):
    spark.createDataFrame(files, FILES).write.parquet(os.path.join(folder, "delivery_files.parquet"))
    return folder


def test_a_stopped_write_leaves_the_earlier_file(scratch):
    fs, path = fs_for(os.path.join(scratch, "44_RI_BB.geojson"))
    with replacing(fs, path) as out:
        out.write(b"whole")
    with pytest.raises(RuntimeError), replacing(fs, path) as out:
        out.write(b"cut")
        raise RuntimeError("stopped")
    assert open(path, "rb").read() == b"whole"
