"""Operators that prepare a text corpus for training language models.

The input schemas are ``doc_id`` and ``text`` for documents; ``page_id``, ``url`` and ``html`` for pages; and ``vec_id``
and ``embedding`` for vectors. Ids are integers. Operators read only their documented columns, so extra columns may have
any name. Unless documented otherwise, an operator returns one row per input row (including duplicates and null ids),
treats null text as an empty string, and returns no rows for empty input. Texts are processed in full, and memory per
task is bounded by a constant plus a multiple of the size of its longest text.
"""
