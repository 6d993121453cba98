"""Operators for preparing text corpora: sharding, duplicate and near-duplicate
removal, benchmark decontamination, secret scans, web archives, quality and
language classifiers, and subword encoding.

Each module holds one operator with a general interface over any DataFrame and
a job function ``(spark, tables_folder) -> DataFrame`` that applies it to the
folder's own tables.
"""
