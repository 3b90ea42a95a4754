"""Tasks that read filings pass them on without holding them."""

import os

import pytest

from blockrate.operators import filings
from blockrate.plans import staging
from blockrate.sources.availability import load_offers
from blockrate.sources.providers import read_providers


def staged_offers(spark, tables):
    return staging.staged_offers(load_offers(spark, tables), read_providers(spark, tables))


def before_first_shuffle(plan: str) -> list[list[str]]:
    """The steps below each shuffle that reads the filings without another one between."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if " Exchange " in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            below, sent = [], None
            for j in range(i + 1, end):
                # Small tables that are sent to every task are no part of the scan.
                if sent is None or depth[j] <= sent:
                    sent = depth[j] if "BroadcastExchange" in lines[j] else None
                    below.append(lines[j])
            if any("max_advertised" in s or "location_id" in s for s in below if "FileScan" in s) and not any(
                    " Exchange " in s for s in below):
                found.append(below)
    return found


def test_staging_writes_few_files_per_state(spark, data_root, scratch):
    path = os.path.join(scratch, "offers")
    staging.availability_staging(spark, os.path.join(data_root, "sf0.01"), path)
    states = [d for d in os.listdir(path) if d.startswith("state_fips=")]
    files = [f for d in states for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
    assert len(files) < len(states) + int(spark.conf.get("spark.sql.shuffle.partitions"))
