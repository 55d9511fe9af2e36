"""Operators that turn a raw text corpus into language-model training data.

All operators follow these conventions; see their docstrings for details:

- Ids are integers. Null text is treated as empty, and texts are always processed in full.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
  Operators that return a new table read only the columns they specify.
"""
