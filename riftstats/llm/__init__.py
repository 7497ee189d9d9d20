"""Operators for preparing text corpora and searching embeddings.

Each module holds one operator with a general interface; ``jobs`` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this subpackage's code by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
