"""tablemine: profile, clean, merge and model development-indicator tables on Spark.

Every operator takes and returns Spark DataFrames (fitted models return a small
coefficient or score DataFrame).  Column names are always arguments, operators
never change session settings, and only results bounded by the number of
columns, bins, grid points or model terms ever reach the driver.  Functions that
run inside tasks are shipped by value, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
