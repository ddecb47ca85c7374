"""Kernels that run inside Spark tasks on size-bounded blocks from the corpus operators.

The package is pickled by value with each task, so executors need its dependencies installed but
not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
