"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator takes
documents with an integer ``doc_id`` and a ``text`` column, treats null text as empty, returns no
rows for empty input, and overwrites input columns that share a name with its output columns.

Each ``doc_id`` identifies one text. Duplicate rows are preserved and get the same result. Rows
with a null id are excluded from comparisons between documents.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and xxhash but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
