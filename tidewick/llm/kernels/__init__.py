"""Helpers that run inside Spark tasks, on Arrow batches and on groups whose size Spark has already bounded.

They are pickled by value with the task, so executors need their dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
