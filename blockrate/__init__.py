"""blockrate: broadband coverage analytics on Spark.

Rates every broadband serviceable location in a census block as served,
underserved or unserved from FCC availability filings, builds per-block
technology / brand / speed-tier profiles, and writes map-ready coverage
layers.  Every job is a DataFrame plan; see README.md for the catalogue.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (Arrow UDFs, file assembly) is shipped by
# value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
