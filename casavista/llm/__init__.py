"""Operators that turn a raw document corpus into training data.

Each module holds one operator: a function from DataFrame to DataFrame with its
own general interface.  ``queries`` applies the operators to a table folder.
"""
