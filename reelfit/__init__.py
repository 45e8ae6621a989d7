"""Rating analytics on Spark: ingest, splits, additive effect models, tuning and scoring."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
