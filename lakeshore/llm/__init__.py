"""Operators that prepare text corpora for training language models.

Functions of this package that run in Python workers are sent there by value,
so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
