"""Operators that prepare web text for language-model training.

Each module holds one operator: its general function over any table of texts,
and a query over the stored ``documents``, ``pages``, ``labels`` or
``benchmark`` tables. Nothing outside this package imports it.
"""
