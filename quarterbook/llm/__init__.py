"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames, followed by
a ``..._job(spark, tables_folder)`` function that applies it to a stored table.
Nothing else in the package imports this subpackage.
"""
