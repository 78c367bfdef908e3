"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface, and a function of
(session, tables folder) that applies it to the whole ``documents`` or
``pages`` table. Nothing outside this subpackage imports it.
"""
