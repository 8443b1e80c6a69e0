"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (``doc_id``, ``text``, ``lang``, ``source``) and read only the
columns they need, so extra columns are safe regardless of their names. ``queries`` applies each
operator to a folder of tables. Nothing else in the library depends on this package.
"""
