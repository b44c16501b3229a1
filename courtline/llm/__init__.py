"""Preparing text corpora for language-model training: one module per operation, all on Spark.

``courtline.llm.jobs`` applies each operation to the tables of a data folder.
"""
