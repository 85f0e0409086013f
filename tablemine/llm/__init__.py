"""Operators that prepare text corpora for training language models.

Functions of this package run inside Spark tasks; they are shipped by value, so executors need
PySpark, NumPy and pandas but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
