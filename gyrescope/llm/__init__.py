"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator with a general interface: it takes DataFrames and
column names and returns a DataFrame. ``queries`` applies them to whole tables.
Nothing outside this subpackage imports it.
"""
