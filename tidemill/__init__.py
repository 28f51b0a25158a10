"""Batch and streaming Spark jobs for loading, profiling, exporting and searching operational data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers used in Spark tasks are serialized with those tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
