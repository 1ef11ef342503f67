"""Prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, every operator follows these rules:

* Texts are never truncated. A null text is treated as an empty string.
* Every input row gets a result, even if its ``doc_id`` is null or duplicated.
* Empty input produces an empty result with the usual schema.
* Added columns overwrite input columns with the same name. All other columns pass through
  unchanged, regardless of their names or null values.

Nothing else in the library depends on this package.
"""
