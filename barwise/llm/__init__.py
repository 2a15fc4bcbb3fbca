"""Operators that prepare text, page and vector collections for training language models.

Each module holds one operator as DataFrame functions; ``queries`` applies
them, with production settings, to the stored tables.
"""
