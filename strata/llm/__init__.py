"""Operators for preparing text corpora: deduplication, extraction, filtering, mixing, scoring and packing.

Each module holds one operator with a general interface and a thin job
``job(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
