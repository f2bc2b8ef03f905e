"""Operators that turn raw pages and documents into training data for language models.

They accept any DataFrame with an integer id column and a text column, ``doc_id`` and ``text`` by
default. Unless an operator documents otherwise:

* Null text is treated as an empty string. Texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Null ids sort last. Each duplicate row gets its own output row.
* Other columns, null or not, never affect the result. Any that share an output column's name are overwritten.

Nothing else in the library imports this package.
"""
