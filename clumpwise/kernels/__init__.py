"""NumPy kernels that run inside Spark tasks, on bounded-size blocks supplied by the operators.

The package is pickled by value with each task, so executors need NumPy and Arrow installed but
not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
