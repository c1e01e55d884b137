"""Preparing text corpora for language-model training, as Spark jobs.

Operators take a DataFrame of documents and return DataFrames; ``queries`` applies them to
whole tables with production parameters.
"""
