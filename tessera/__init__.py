"""tessera: DataFrame operators and batch/streaming jobs for cleaning, exploring and
modelling tabular records and text collections on Apache Spark.

Layout:
  sources/    readers and writers (tables, line-oriented files, CSV/JSON round trips)
  functions/  Column -> Column building blocks (scores, bands, tokens, hashing, distributions)
  operators/  DataFrame -> DataFrame building blocks (cleaning, ordering, statistics, arrays)
  plans/      the end-to-end jobs and reports, one function of (spark, data_root) each
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside Python workers (network
# training, per-partition statistics) are shipped by value, so executors do not
# need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
