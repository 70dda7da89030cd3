"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its
own column and parameter arguments; ``corpus_jobs`` applies them to a folder of tables.

Functions of this package travel to the executors by value, so the package need
not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
