"""Text preparation for language model training: filtering, deduplication, sharding and packing.

Unless documented otherwise, operators read only ``doc_id`` (an integer) and ``text``, so other
columns may have any name. Null text is treated as empty, a null id is a valid id that sorts last,
and empty input produces empty output. Texts are always processed whole, so a task's memory use is
proportional to the longest text.

Nothing else in the library depends on this package.
"""
