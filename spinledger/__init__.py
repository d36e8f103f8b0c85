"""Listening-history ingestion and analytics on Apache Spark.

Each layer depends only on those listed before it:

``functions``  column expressions: local time, calendar periods, text parsing
``operators``  reusable DataFrame operations: consecutive runs, rankings, merges, graphs
``sources``    input tables, delivered files and stored tables
``analytics``  reports, implemented as DataFrame transformations
``models``     predictions, recommendations and segments
``loading``    loads and refreshes that keep stored tables up to date
``plans``      runnable batch jobs that read a data directory and write their results
``streaming``  runnable Structured Streaming jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value, so executors need numpy and Arrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
