"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the jobs that use them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
