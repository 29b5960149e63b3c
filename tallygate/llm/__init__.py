"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns and, unless documented otherwise, handles edge cases as follows:

- Null text is treated as empty, and text is never truncated.
- Where order matters, documents are sorted by `doc_id` ascending, nulls last. Different texts with the same id are
  distinct documents, with a hash of the text as the tiebreaker.
- Rows with the same id and text are duplicates of one document, and each receives that document's result.
- Other columns are never read, regardless of name. Columns listed in `keep` are passed through, unless the
  operator outputs a column with the same name, which overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
