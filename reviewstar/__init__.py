"""Layered warehouse for independent medical-review cases, built on Spark.

The package loads landing files into a raw layer, scores and summarizes each case's free-text
findings, keeps a full-text index over them, models the cases as a star schema with stable
surrogate keys, publishes outcome reports, and carries later delivery files through all layers
incrementally. Every step is a DataFrame job; nothing calls an external service.

Sub-packages:

* ``functions``  column expressions: null tokens, normalization, year binning, tokens, sentences
* ``sources``    landing files (CSV and Parquet stand-ins) and the layered table store
* ``operators``  keys, dimensions, fact, enrichment, search, reports and quality checks
* ``plans``      whole loads (initial and incremental) and one job per published result
* ``streaming``  restartable streams for delivery ingest and index refresh
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Functions of this package travel to the executors with the job, which then don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
