"""Small hand-built inputs with answers worked out by hand."""

import json
import os
import struct

import pytest

from blockrate.functions.service import pad_geoid
from blockrate.operators import coverage, filings, holders, ranking, statistics
from blockrate.operators.filings import expand_state_selectors
from blockrate.sources import providers
from tests.helpers import block, offer, tier, write_tables

BLOCK = "440010302002017"


def loc(suffix):
    return f"106542{suffix}"


def cable_block_rows(repaired_row=False):
    """One block, two cable brands, all low latency (invented filing lines)."""
    rows = [offer(loc(s), "i3 Broadband", "350085", 40, 2000, 40, 1, "X")
            for s in ("5560", "5570", "5587", "5598", "5605", "5607", "5617", "5636")]
    rows += [offer(loc(s), "Cox Communications", "130360", 40, 60, 10, 1, "R")
             for s in ("5560", "5570", "5598", "5636")]
    rows += [offer(loc("5605"), "Cox Communications", "130360", 40, 1000, 50, 1, "R"),
             offer(loc("5617"), "Cox Communications", "130360", 40, 2000, 100, 1, "R"),
             offer(loc("5587"), "Cox Communications", "130360", 40, 2000, 100, 1, "B"),
             offer(loc("5607"), "Cox Communications", "130360", 40, 2000, 100, 1, "X")]
    if repaired_row:
        rows.append(offer(loc("5573"), "Cox Communications", "130360", 40, 60, 10, 1, "R"))
    return rows


@pytest.mark.parametrize("repaired,expected", [
    (False, {"total_bsls": 8, "residential_bsls": 7, "total_served": 8, "total_underserved": 0}),
    (True, {"total_bsls": 9, "residential_bsls": 8, "total_served": 8, "total_underserved": 1}),
])
def test_best_offer_mode_counts(spark, scratch, repaired, expected):
    folder = write_tables(spark, scratch, availability=cable_block_rows(repaired))
    row = statistics.block_service_totals(spark, folder).collect()[0].asDict()
    assert {k: row[k] for k in expected} == expected
    buckets = {r["class"]: r["served"] for r in statistics.class_score_buckets(spark, folder).collect()}
    assert buckets == {"R": 1, "B": 1, "X": 6}


@pytest.mark.parametrize("repaired,underserved,total", [(False, 4, 8), (True, 5, 9)])
def test_per_class_mode_counts(spark, scratch, repaired, underserved, total):
    folder = write_tables(spark, scratch, availability=cable_block_rows(repaired))
    row = statistics.per_class_service_totals(spark, folder).collect()[0]
    assert (row.served_r, row.served_b, row.served_x) == (2, 1, 8)
    assert row.total_underserved == underserved
    assert row.total_bsls == total and row.residential_bsls == total
    assert row.total_unserved == 0


def test_ties_break_by_technology_then_brand_then_class(spark, scratch):
    rows = [
        offer("1", "Zeta", "2", 50, 100, 20, 1, "R", tech_word="FibertothePremises"),
        offer("1", "Alpha", "1", 40, 100, 20, 1, "B"),
        offer("2", "beta", "3", 40, 100, 20, 1, "R"),
        offer("2", "Beta", "4", 40, 100, 20, 1, "X"),
        offer("3", "Same", "5", 40, 100, 20, 1, "X"),
        offer("3", "Same", "5", 40, 100, 20, 1, "B"),
        offer("4", "Sat", "6", 60, 500, 100, 1, "R", tech_word="GSOSatellite"),
    ]
    folder = write_tables(spark, scratch, availability=rows)
    best = {r.location_id: (r.technology, r.brand_name, r["class"])
            for r in ranking.best_offer_per_location(spark, folder).collect()}
    # Cable (40) precedes fiber (50); 'B' sorts before 'b'; B precedes X;
    # a satellite-only location is not rated at all.
    assert best == {"1": (40, "Alpha", "B"), "2": (40, "Beta", "X"), "3": (40, "Same", "B")}


def test_geoid_padding_never_cuts(spark):
    df = spark.createDataFrame([("1001",), ("44001030200201",), ("4400103020020170",)], "g string")
    out = [r.p for r in df.select(pad_geoid(pad_geoid("g")).alias("p")).collect()]
    assert out == ["000000000001001", "044001030200201", "4400103020020170"]


def test_unknown_technology_fails_naming_code(spark, scratch):
    folder = write_tables(spark, scratch, availability=[offer("1", tech=99)])
    with pytest.raises(Exception, match="99"):
        filings.decode_technology(spark, folder).collect()


def test_invalid_rows_report_first_rule(spark, scratch):
    rows = [offer("1", tech=99, cls="Q"), offer("2", cls="Q"), offer("", brand=""),
            offer("4", down=-1), offer("5", block="44a01"), offer("6")]
    folder = write_tables(spark, scratch, availability=rows)
    got = {r.location_id: r.reason for r in filings.invalid_offer_rows(spark, folder).collect()}
    assert got == {"1": "technology", "2": "class", "": "missing", "4": "speed", "5": "block"}


def test_state_ranges_follow_fips_order():
    assert [a for a, _ in expand_state_selectors(["AL..CA", "RI", "XX"])] == [
        "AL", "AK", "AZ", "AR", "CA", "RI"]
    with pytest.raises(ValueError):
        expand_state_selectors(["CA..AL"])
    with pytest.raises(ValueError):
        expand_state_selectors(["AL..QQ"])


def test_provider_snapshots_and_holders(spark, scratch):
    p_text = "bdc_us_provider_list_D24_26nov2024.csv"
    p_date = "bdc_us_provider_list_J25_04feb2025.zip"
    prov = [(p_text, 1, "100001", "First Holder"), (p_text, 2, "100001", "Corrected Holder"),
            (p_text, 3, "100002", ""), (p_date, 1, "100001", "Date Holder")]
    avail = [offer("1", provider="100001"), offer("2", provider="100002"),
             offer("3", provider="100003")]
    folder = write_tables(spark, scratch, availability=avail, providers=prov)
    assert {r.provider_file for r in providers.provider_snapshot_scan(spark, folder).collect()} == {p_text}
    assert {r.provider_file for r in providers.provider_snapshot_by_date(spark, folder).collect()} == {p_date}
    got = {r.provider_id: (r.holding_company, r.listed)
           for r in holders.holding_company_join(spark, folder).collect()}
    assert got == {"100001": ("Corrected Holder", True), "100002": (None, True),
                   "100003": ("Unknown", False)}


CABLE_VALUE = {
    # Two invented cable brands: 23 locations at 2000/40 and 3 at 2000/100,
    # two of those shared.
    "Brand One": {"Holding_Company": "Holder One", "R": [], "B": [],
                  "X": [tier(2000, 40, "1", [str(1000 + i) for i in range(23)])]},
    "Brand Two": {"Holding_Company": "Holder Two", "R": [tier(2000, 100, "1", ["1000", "1001", "2000"])],
                  "B": [], "X": []},
}


def test_flagship_plan_stays_in_the_jvm(spark, data_root):
    df = coverage.block_service_statistics(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_plan_shape(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = coverage.block_service_statistics(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # Shuffles: offers by block, census by block.
    assert plan.count("Exchange hashpartitioning") == 2
    # The top-1 per location runs after the exchange only, so scan tasks hold no offers.
    assert "WindowGroupLimit" in plan and plan.rindex("WindowGroupLimit") < plan.rindex("Exchange hashpartitioning")
    # Only the checked file list is broadcast; the census join is a shuffle join.
    assert plan.count("BroadcastExchange") == 1 and "SortMergeJoin" in plan


def test_block_totals_ignore_row_order_and_repeats(spark, scratch):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    tiers = st.tuples(st.sampled_from(["1", "2", "3", "10"]), st.sampled_from(["A", "B", "b"]),
                      st.sampled_from([10, 40, 50, 60, 71]), st.sampled_from([10, 25, 100, 400]),
                      st.sampled_from([1, 3, 20, 100]), st.sampled_from([0, 1]),
                      st.sampled_from(["R", "B", "X"]))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(tiers, min_size=1, max_size=8))
    def check(picked):
        rows = [offer(l, b, "1", t, d, u, ll, c,
                      tech_word={10: "Copper", 40: "Cable", 50: "FibertothePremises",
                                 60: "GSOSatellite", 71: "LicensedFixedWireless"}[t])
                for l, b, t, d, u, ll, c in picked]
        one = write_tables(spark, os.path.join(scratch, "one"), availability=rows)
        many = write_tables(spark, os.path.join(scratch, "many"),
                            availability=list(reversed(rows)) + rows)
        a = statistics.block_service_totals(spark, one).collect()
        b = statistics.block_service_totals(spark, many).collect()
        assert a == b
        for r in a:
            assert r.total_served + r.total_underserved + r.total_unserved == r.total_bsls

    check()


def test_command_line_writes_selected_states(spark, scratch, capsys):
    from blockrate.__main__ import main

    rows = cable_block_rows() + [offer("7", block="020010302002001", path=(
        "USA_FCC-bdc/02_AK_Alaska/bdc_02_Cable_fixed_broadband.csv"))]
    folder = write_tables(spark, scratch, availability=rows,
                          census=[block(BLOCK), block("020010302002001")])
    out = os.path.join(scratch, "out")
    main(["-d", folder, "-s", "RI", "XX", "-o", out])
    assert os.path.exists(os.path.join(out, "geojson", "44_RI_Rhode_Island", "44_RI_BB.geojson"))
    assert not os.path.exists(os.path.join(out, "geojson", "02_AK_Alaska"))
    assert "44" in capsys.readouterr().out


def test_class_buckets_partition_rated_locations(spark, data_root):
    tables = os.path.join(data_root, "odd")
    totals = {(r.state_fips, r.block_geoid): r.total_bsls
              for r in statistics.block_service_totals(spark, tables).collect()}
    ids = {}
    for r in statistics.class_score_buckets(spark, tables).collect():
        ids.setdefault((r.state_fips, r.block_geoid), []).extend(
            list(r.served_ids) + list(r.underserved_ids) + list(r.unserved_ids))
    assert set(ids) == set(totals)
    for key, found in ids.items():
        assert len(found) == len(set(found)) == totals[key]


def test_select_states_job_fails_on_bad_ranges(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError, match="reversed"):
        filings.select_states(spark, tables, ("CA..AL",))
    with pytest.raises(ValueError, match="unknown"):
        filings.select_states(spark, tables, ("AL..XX",))
    got = {r.state_abbr for r in filings.select_states(spark, tables, ("RI", "XX")).collect()}
    assert got <= {"RI"}
