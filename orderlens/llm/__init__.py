"""Operators for preparing text corpora as training data, and the queries that apply them.

Each module holds one operator as functions from DataFrame to DataFrame, and a function of
``(spark, base_dir)`` that applies it to a whole stored table. ``doc_id`` names a document
and ``text`` is its content; any other column is left alone.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them: executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
