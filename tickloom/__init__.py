"""Market tick ingestion and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so executors don't need tickloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
