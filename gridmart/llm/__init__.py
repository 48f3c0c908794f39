"""Prepare text corpora for language model training: scan, filter, deduplicate, mix and pack.

Operators read ``doc_id``, ``text`` and any other columns they specify. Extra input columns never collide with
their own. Operators that need intermediate tables take a `gridmart.sources.scratch.Scratch`, which must not
be cleaned up until the result has been consumed.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
