"""Operators that turn a corpus of documents into training data for language models.

A documents table has ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Invalid UTF-8 bytes are treated as the replacement character. Retained rows are not modified.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Added columns overwrite existing columns of the same name.
- Ids may be null or duplicated. Each operator documents how that affects its result.
- Intermediate tables are written to the session's shared folder, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
