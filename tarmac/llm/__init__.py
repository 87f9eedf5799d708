"""Corpus preparation for language-model training: classify, deduplicate, mix, search and encode texts.

Every operator takes a DataFrame and column names and returns a DataFrame.
Heavy per-text work runs as NumPy over Arrow batches inside Spark tasks; all
grouping, joining and counting across documents is done by Spark.
"""
