"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, shuffles and joins; NumPy, Arrow and DuckDB process bounded batches
within tasks. Operators that add columns overwrite input columns with the same names and pass all
other columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
