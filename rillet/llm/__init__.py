"""Preparation of language-model training data on Spark DataFrames.

Each module holds one operation; ``queries`` applies them to whole tables.
Nothing outside this subpackage imports it.
"""
