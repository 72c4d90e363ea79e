"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators read only the ``doc_id`` (integer) and ``text`` columns, so extra columns can't cause name
collisions. Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and an empty
input produces an empty result with the usual schema. Each operator documents how it handles null
and duplicate ids.
"""
