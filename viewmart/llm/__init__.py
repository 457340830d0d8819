"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its Python functions are pickled by value and
shipped with each task, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
