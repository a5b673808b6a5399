"""Retail analytics and table maintenance on Spark DataFrames."""

import sys

try:
    # Functions of this package that run inside Python workers (pandas folds,
    # the workbook codec) are pickled by value, so executors do not need the
    # package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass
