"""Small document tables for the tests of corpus operations."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, _digest int"


def documents(spark, rows, partitions=3):
    """A documents table of (doc_id, text) rows, with two extra columns whose names may clash."""
    full = [(i, t, None, "made up", len(t) if t else None, "s", i and i % 7) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)
