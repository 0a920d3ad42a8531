"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`cartlens.llm.queries` applies them to the corpus tables of a folder.
Nothing else in the package imports this subpackage.
"""
