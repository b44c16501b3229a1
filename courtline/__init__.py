"""courtline: turn raw basketball feeds into one analysis-ready row per game, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), whole jobs that read a
folder of tables (``plans``) and Structured Streaming variants (``streaming``).
"""

__version__ = "0.1.0"
