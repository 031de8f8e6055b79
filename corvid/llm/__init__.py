"""Operators for preparing text and vectors as training data.

Each module holds one operator with a general interface; ``queries`` applies
them to whole stored tables.
"""
