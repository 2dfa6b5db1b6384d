"""Purchase attribution and conversion backfill on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side Python helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
