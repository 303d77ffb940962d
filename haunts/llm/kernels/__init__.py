"""NumPy and Arrow kernels that run inside tasks, on batches that Spark has partitioned and shuffled.

The kernels are pickled by value with each task, so this library does not need to be installed on executors. For
the same reason, they must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
