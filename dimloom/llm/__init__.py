"""Operators that clean, filter, score and encode text for language-model training.

Every operator takes and returns DataFrames. Work on single texts runs in Arrow
batches with numpy; everything that brings rows together runs as Spark joins
and aggregations. ``dimloom.llm.jobs`` has ready-to-run jobs over a folder of
Parquet tables.
"""
