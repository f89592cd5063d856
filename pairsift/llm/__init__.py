"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffling, and NumPy does the computation within each task. Nothing else
in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
