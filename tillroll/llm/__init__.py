"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators take documents with `doc_id` (long) and `text` columns, and treat null text as
empty. Other columns are never read. Operators that pass input columns through overwrite any whose name collides with
an added column. Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
