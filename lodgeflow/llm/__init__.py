"""Preparing text corpora for language-model training: filters, deduplication, archives and packing.

Operators take DataFrames; ``queries`` holds the jobs of ``(spark, base_dir)`` over the stored
tables ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
