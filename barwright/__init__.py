"""Market-data bars, order-book analytics and forecasts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are shipped with their
# tasks. The package then only needs to be installed on the driver, not on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
