"""Prepare a text corpus for language model training: filtering, deduplication, scanning, tokenization and packing.

Operators read an integer ``doc_id`` and a ``text`` column, and return ``doc_id`` with their own output columns, so
other input columns never cause name collisions. Operators that score or rewrite documents also accept ``carry=True``,
which includes the full input row as a ``doc`` struct and avoids joining the results back to the input.
"""

from railtide.session import register_pickle_by_value

register_pickle_by_value(__name__)
