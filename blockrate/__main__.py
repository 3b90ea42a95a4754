"""Command line: rate census blocks and write coverage layers for states.

    python -m blockrate -d BASE -s AL..CA RI -o OUT [--run-id ID] [--per-class]

``BASE`` holds the staged tables (``availability``, ``providers``,
``census_blocks``); states are codes or inclusive ranges in FIPS order, all
states when omitted.  Prints per-state totals of the layer written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blockrate.operators.filings import expand_state_selectors
from blockrate.plans.layers import run_coverage_layers
from blockrate.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blockrate", description=__doc__.splitlines()[0])
    parser.add_argument("-d", "--base-dir", required=True, help="folder of the staged tables")
    parser.add_argument("-s", "--states", nargs="*", help="state codes or ranges such as AL..CA")
    parser.add_argument("-o", "--output-dir", required=True, help="where layers are written")
    parser.add_argument("--run-id", help="reuse to resume a stopped run")
    parser.add_argument("--per-class", action="store_true", help="rate per customer class")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("blockrate").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    states = ([fips for _, fips in expand_state_selectors(args.states)]
              if args.states else None)
    layer = run_coverage_layers(spark, args.base_dir, args.output_dir, states=states,
                                run_id=args.run_id, per_class=args.per_class)
    (layer.groupBy("state_fips")
     .agg(F.count("*").alias("blocks"), F.sum("TotalServed").alias("served"),
          F.sum("TotalUnderserved").alias("underserved"),
          F.sum("TotalUnserved").alias("unserved"))
     .orderBy("state_fips").show(100, truncate=False))


if __name__ == "__main__":
    main()
