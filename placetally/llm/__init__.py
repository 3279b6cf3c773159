"""Operators that prepare a text corpus for training language models.

They build on the library's general helpers; nothing else in the library depends on them.
"""
