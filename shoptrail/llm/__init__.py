"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix, pack.

The operators read ``doc_id`` and ``text``, and some also read ``source`` or ``lang``. Null text is
treated as empty. Operators that score or label documents return only their own columns, and filters
return only the input columns, so extra input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
