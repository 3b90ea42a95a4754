"""Choice of source files, states and run ids on small made-up tables."""

import os

import pytest

from blockrate.operators.filings import select_states
from blockrate.sources import availability
from blockrate.sources.providers import latest_by_date, latest_by_text
from blockrate.streaming.ingest import streaming_availability_ingest


def test_one_provider_list_of_two_with_one_date(spark):
    name = "bdc_us_provider_list_J24_04jun2024"
    rows = [(f"{name}.csv", 1, "000001", "A"), (f"{name}.zip", 1, "000001", "A"),
            ("bdc_us_provider_list_D23_01dec2023.csv", 1, "000001", "B")]
    lists = spark.createDataFrame(
        rows, "provider_file string, row_seq bigint, provider_id string, holding_company string")
    for choose in (latest_by_text, latest_by_date):
        assert [r.provider_file for r in choose(lists).collect()] == [f"{name}.zip"]


def test_unknown_states_select_nothing(spark, data_root):
    assert select_states(spark, os.path.join(data_root, "sf0.001"), ("XX",)).count() == 0


def test_state_selection_reaches_the_scan(spark, data_root, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    selected = select_states(spark, tables, ("AL..CA", "RI"))
    plan = selected._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(source_file" in plan
    counts = sorted(map(tuple, selected.collect()))
    monkeypatch.setattr(availability, "FILE_LIST_LIMIT", 0)
    assert counts and counts == sorted(
        map(tuple, select_states(spark, tables, ("AL..CA", "RI")).collect()))


def test_stream_reads_a_table_of_part_files(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{tables}/availability.parquet").repartition(3).write.parquet(
        f"{scratch}/availability.parquet")
    found = [sorted(map(tuple, streaming_availability_ingest(spark, d).collect()))
             for d in (tables, scratch)]
    assert found[0] and found[0] == found[1]
