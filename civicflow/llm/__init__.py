"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with a general interface and a thin query function
``(spark, folder) -> DataFrame`` that applies it to the tables of a folder.
"""
