"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame; `jobs` binds them to
the tables of a landed folder with production parameters. Nothing else in the
library imports this subpackage.
"""
