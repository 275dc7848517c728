"""Operators that turn raw text tables into training data.

Each module holds one operator over DataFrames with its own general interface;
``jobs`` applies them to a folder of tables. Nothing else in the package
imports this subpackage.
"""
