"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``jobs`` applies them
to a folder of input tables.
"""

import sys

from pyspark import cloudpickle

# Python workers get these modules' functions by value, so the package need not be installed where they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
