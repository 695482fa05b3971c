"""Prepare text for language model training: filter, deduplicate, score, tokenize and pack.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless its
docstring says otherwise, it returns one row per input row and handles edge cases as follows:

- Null text is treated as empty, and texts are never truncated.
- Null ids are preserved and sort last.
- Rows with the same id and text are one document, and each row gets that document's result. Rows
  with the same id and different texts are different documents.
- Other columns are neither read nor returned, so they cannot collide with output or intermediate
  columns.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
