"""NumPy kernels that run inside tasks, on blocks that Spark has partitioned and shuffled.

They are pickled by value with each task, so executors need NumPy and PyArrow but not this library. For the same
reason, they must not import library modules from outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
