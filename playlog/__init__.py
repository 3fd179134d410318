"""Load, store and analyse music listening history with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so that this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
