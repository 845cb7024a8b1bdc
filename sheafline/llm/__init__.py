"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- Every input row produces an output row, including duplicates and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect the result. When they are passed through, any whose name matches an
  output column (case-insensitively) is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
