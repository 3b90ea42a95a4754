"""Approximate answers against exact ones, and the stateful jobs' guarantees."""

import os

from pyspark.sql import functions as F

from blockrate.operators import footprints, holders
from blockrate.plans.incremental import read_coverage, upsert_coverage
from blockrate.sources.availability import distinct_offers, load_offers
from blockrate.sources.census import read_census_blocks
from blockrate.sources.providers import holder_map, read_providers
from blockrate.streaming.ingest import block_counts, current_block_counts, location_marks, start_ingest
from tests.helpers import offer, rows_of, write_tables


def test_approx_provider_reach_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r.holding_company: r.approx_locations
              for r in holders.approx_provider_reach(spark, tables).collect()}
    exact_df = holders.with_holding_company(
        load_offers(spark, tables), holder_map(read_providers(spark, tables))
    ).groupBy("holding_company").agg(F.countDistinct("location_id").alias("n"))
    exact = {r.holding_company: r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for holder, n in exact.items():
        assert abs(approx[holder] - n) <= 0.05 * n


def test_approx_speed_quantiles_rank_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r.state_fips, r.technology): (r.p50_download, r.p90_download)
           for r in footprints.approx_speed_quantiles(spark, tables).collect()}
    values = (distinct_offers(load_offers(spark, tables))
              .groupBy("state_fips", "technology")
              .agg(F.sort_array(F.collect_list("download")).alias("v")).collect())
    assert len(values) == len(got)
    for r in values:
        v, n = r.v, len(r.v)
        for q, answer in zip((0.5, 0.9), got[(r.state_fips, r.technology)]):
            ranks = [i + 1 for i, x in enumerate(v) if x == answer]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_streaming_ingest_is_order_and_repeat_independent(spark, scratch):
    rows = [offer("1", down=100, up=20), offer("1", down=25, up=3), offer("2", down=25, up=3),
            offer("3", tech=60, tech_word="GSOSatellite"), offer("1", down=100, up=20)]
    source = os.path.join(scratch, "incoming")
    # Two arrivals that split and repeat the rows differently.
    write_tables(spark, os.path.join(source, "a"), availability=rows[3:] + rows[:1])
    write_tables(spark, os.path.join(source, "b"), availability=rows[1:4])
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    for part in ("a", "b"):
        folder = os.path.join(source, part, "availability.parquet")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(files, f"{part}-{name}"))
    table = os.path.join(scratch, "counts")
    q = start_ingest(spark, files, table, os.path.join(scratch, "cp"), files_per_trigger=1)
    q.awaitTermination()
    streamed = rows_of(current_block_counts(spark, table))
    expected = [("44", "440010302002017", 3, 2, 1, 1)]
    assert streamed == expected
    batch = block_counts(location_marks(load_offers(spark, os.path.join(source, "a"))))
    assert rows_of(batch) == [("44", "440010302002017", 2, 1, 1, 0)]


def test_streaming_state_grows_with_blocks_and_not_with_locations(spark, scratch):
    blocks = ("440010302002017", "440010302002018")
    folder = write_tables(spark, scratch, availability=[
        offer(str(n), down=down, up=20, block=b) for b in blocks for n in range(50) for down in (10, 100)])
    q = start_ingest(spark, os.path.join(folder, "availability.parquet"),
                     os.path.join(scratch, "counts"), os.path.join(scratch, "cp"))
    q.awaitTermination()
    kept = max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in q.recentProgress)
    assert kept == len(blocks)
    assert rows_of(current_block_counts(spark, os.path.join(scratch, "counts"))) == [
        ("44", b, 50, 50, 50, 0) for b in blocks]


def test_upsert_replaces_only_batch_states_and_is_idempotent(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    census = read_census_blocks(spark, tables)
    offer_rows = load_offers(spark, tables)
    low = F.col("state_fips").cast("int") < 30
    table = os.path.join(scratch, "coverage")
    upsert_coverage(spark, table, offer_rows.where(low), census)
    first = rows_of(read_coverage(spark, table))
    upsert_coverage(spark, table, offer_rows.where(~low), census)
    both = rows_of(read_coverage(spark, table))
    assert set(first) <= set(both)
    upsert_coverage(spark, table, offer_rows.where(~low), census)
    assert rows_of(read_coverage(spark, table)) == both
    from blockrate.operators.coverage import load_block_values
    full = load_block_values(spark, tables).select(
        "state_fips", "block_geoid", "housing20", "total_served", "total_underserved",
        "total_unserved")
    assert both == rows_of(full)


def test_streaming_restart_neither_loses_nor_repeats(spark, scratch):
    rows_a = [offer("1", down=100, up=20), offer("2", down=25, up=3)]
    rows_b = [offer("2", down=100, up=20), offer("3", tech=60, tech_word="GSOSatellite"),
              offer("1", down=100, up=20)]
    files = os.path.join(scratch, "files")
    os.makedirs(files)

    def arrive(name, rows):
        folder = write_tables(spark, os.path.join(scratch, name), availability=rows)
        part = os.path.join(folder, "availability.parquet")
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(files, f"{name}-{f}"))

    table, cp = os.path.join(scratch, "counts"), os.path.join(scratch, "cp")
    arrive("a", rows_a)
    start_ingest(spark, files, table, cp).awaitTermination()
    assert rows_of(current_block_counts(spark, table)) == [("44", "440010302002017", 2, 2, 1, 1)]
    # The query stops; a new file arrives; the restarted query resumes.
    arrive("b", rows_b)
    start_ingest(spark, files, table, cp).awaitTermination()
    assert rows_of(current_block_counts(spark, table)) == [("44", "440010302002017", 3, 2, 2, 0)]
    start_ingest(spark, files, table, cp).awaitTermination()
    assert rows_of(current_block_counts(spark, table)) == [("44", "440010302002017", 3, 2, 2, 0)]


def test_staging_fails_naming_bad_values(spark, scratch):
    import pytest

    from blockrate.plans.staging import availability_staging

    folder = write_tables(spark, os.path.join(scratch, "t1"), availability=[offer("1", cls="Q")])
    with pytest.raises(Exception, match="unknown customer class: Q"):
        availability_staging(spark, folder, os.path.join(scratch, "o1")).collect()
    folder = write_tables(spark, os.path.join(scratch, "t2"), availability=[offer("1", brand=None)])
    with pytest.raises(Exception, match="null brand_name"):
        availability_staging(spark, folder, os.path.join(scratch, "o2")).collect()
