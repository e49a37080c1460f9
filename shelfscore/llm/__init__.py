"""Operators that prepare text corpora for language-model training.

Document operators read the ``doc_id`` and ``text`` columns. Reports ignore all other columns and
filters pass them through unchanged, so their names never collide. Null text is treated as empty, and
empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
