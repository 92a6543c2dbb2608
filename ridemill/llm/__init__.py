"""Operators that prepare a document corpus for language model training.

A *documents* DataFrame has an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Other columns are ignored regardless of their names, and empty input produces empty output.
- Null text is treated as empty. Texts are processed in full; task memory scales with the longest
  single text, never with table or group size.
- Rows that share a ``doc_id`` each get their own output row, and identical rows get equal results.
- When only one of several documents can be selected, the smallest ``doc_id`` takes precedence.

Nothing else in the library imports this package.
"""
