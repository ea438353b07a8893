"""Operators that prepare text for language-model training, and the queries built on them.

Nothing outside this package imports it, so it can be left out of an installation.
"""
