"""Operators that prepare text, pages and vectors as language-model training data.

Each module holds one operator with its own interface over DataFrames;
``jobs`` applies the operators to whole tables.  Nothing else in the library
imports this subpackage.
"""
