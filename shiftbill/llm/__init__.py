"""Corpus preparation for language model training: filtering, deduplication, mixing and archiving.

Each operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. All operators
follow these conventions, and each operator's docstring explains how they apply to its output.

* An operator reads only the columns it specifies, so other columns may have any name.
* Null text is treated as empty. Text is never truncated. Empty input produces empty output.
* Occurrences are ordered by ``doc_id``, then by offset within the document. This ordering breaks all ties, so
  results are deterministic regardless of partitioning or row order.
* Rows with the same ``doc_id`` are redeliveries of one document and never count as duplicates of each other.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
