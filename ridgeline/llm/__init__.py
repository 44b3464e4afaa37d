"""Operators that prepare text for language-model training.

Each module holds one operator as functions over DataFrames; :mod:`ridgeline.llm.queries`
applies them, with production settings, to a folder of tables.
"""
