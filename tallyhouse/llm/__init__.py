"""Operators that prepare a text corpus for training language models.

This package depends on the core library, but the core library does not depend on it.
"""
