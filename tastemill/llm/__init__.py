"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. It additionally requires ``regex``,
``tokenizers`` and ``xxhash`` on the driver and all executors.

Operators that add columns preserve all input rows and columns, but overwrite existing columns
with the same name. All other operators read only the specified columns.
"""
