"""Operators that prepare text, page and vector corpora for model training.

Each module holds one operator with its own general interface; ``jobs``
applies the operators to the corpus tables.
"""
