"""Operators that turn raw pages and documents into training data for language models.

`README.md` in this directory gives an overview, and `queries` applies each operator to a directory
of tables. Nothing else in the library imports this package.
"""
