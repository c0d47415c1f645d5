"""Operators for preparing text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; :mod:`sensorium.llm.queries`
applies each to the tables of a folder.
"""
