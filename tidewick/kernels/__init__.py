"""NumPy kernels that run inside tasks, on rows that Spark has already partitioned and sorted.

They are pickled by value, so executors need NumPy, pandas and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
