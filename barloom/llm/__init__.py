"""Operators that prepare a text corpus for training a language model.

Nothing else in barloom depends on this subpackage. Unless documented otherwise, an operator takes a
DataFrame with ``doc_id`` and ``text`` and follows these rules:

- It returns one row per input row, including duplicates, so empty input gives an empty result.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- A null text has no words and no lines. A null ``doc_id`` is treated as a regular id.
- Texts are never truncated, regardless of length.
- Offsets are zero-based and measured in code points, and end offsets are exclusive.

Operators that run Python on the executors lower ``spark.sql.execution.arrow.maxBytesPerBatch`` if it is unset.
"""
