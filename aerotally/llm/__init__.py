"""Operators that turn a crawl into training data: filtering, deduplication, tokenizing, sharding.

A document table has ``doc_id`` and ``text`` columns. All operators handle edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* Rows with the same id and text are one document. Each row gets that document's result.
* Where order matters, documents are sorted by id with nulls first. Ties between different texts
  with the same id are broken by a hash of the text.
* Empty input produces empty output.
* Other columns never affect a result. An input column named like an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
