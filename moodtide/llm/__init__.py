"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. `jobs` applies each operator to a directory
of tables, and `stages` defines the stages of the corpus pipeline.

Operators read only the specified input columns, so extra columns cannot cause name collisions.
"""
