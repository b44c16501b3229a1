"""Finding licence phrases and notices by diagonal voting.

Every pair of neighbouring words in a document is joined, by hash, to the places of the same pair
in short licence templates. Each match votes for the diagonal (document position minus template
position) on which the template would lie. A phrase is found where one diagonal holds all its
pairs. A longer notice may have words added or dropped, which shifts part of it to a neighbouring
diagonal, so close diagonals are merged and the merged span is verified by the share of the
notice that it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.common import lower_ascii, row_key, text_or_empty

#: A word is a run of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences by which well-known licences are recognised; small changes are allowed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
}

#: Pairs made only of these words are too common to vote.
FUNCTION_WORDS = {"a", "and", "any", "are", "in", "is", "it", "may", "of", "or", "the", "this", "to", "under", "with", "you"}

#: A copy's diagonals lie within this many hundredths of the notice's length.
MAX_SHIFT = 50

#: Share of a notice's voting pairs that a span must hold.
MIN_COVER = 0.7


def template_pairs(spark: SparkSession) -> DataFrame:
    """All voting word pairs of the templates: a fixed table of under 200 rows."""
    rows = []
    for n, (template, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = template.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if not {a, b} <= FUNCTION_WORDS]
        rows += [(n, template in PHRASES, label, len(words), len(pairs), i, f"{a} {b}") for i, a, b in pairs]
    table = spark.createDataFrame(
        rows, "template int, exact boolean, label string, n_template int, n_pairs int, place int, template_pair string"
    )
    return table.withColumn("hash", F.xxhash64("template_pair"))


def _word_pairs(words: Column) -> Column:
    return F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda word, i: F.concat(F.get(words, i), F.lit(" "), word))


def find_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Verified licence spans: document key, label, exact or not, first and last word, cover."""
    words = F.regexp_extract_all(lower_ascii(text_or_empty(text)), F.lit(WORD), F.lit(0))
    pairs = docs.select(row_key(doc_id, text).alias("key"), words.alias("words")).select(
        "key", F.posexplode(_word_pairs(F.col("words"))).alias("position", "pair")
    )
    votes = pairs.withColumn("hash", F.xxhash64("pair")).join(
        F.broadcast(template_pairs(docs.sparkSession)), "hash"
    ).where("pair = template_pair")
    template = ["key", "template", "exact", "label", "n_template", "n_pairs"]
    # A set of places, so rows that repeat a document do not vote twice.
    diagonals = votes.groupBy(*template, (F.col("position") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places")
    )
    phrases = diagonals.where("exact and size(places) = n_pairs").select(
        "key", "label", "exact", F.col("diagonal").alias("first_word"),
        (F.col("diagonal") + F.col("n_template") - 1).alias("last_word"), F.lit(1.0).alias("cover"),
    )
    # Every diagonal is merged with those shortly after it. Of spans that so share diagonals, the best stays, then the first.
    # Stray matches around a notice thus neither stretch its span nor hide it.
    near = Window.partitionBy("key", "template").orderBy((F.col("diagonal") * 100 / F.col("n_template")).cast("long"))
    merged, around = near.rangeBetween(0, MAX_SHIFT), near.rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    rank = F.struct("cover", -F.col("diagonal"))
    notices = (
        diagonals.where("not exact")
        .withColumns({
            "found": F.size(F.array_distinct(F.flatten(F.collect_list("places").over(merged)))),
            "first_word": F.min(F.col("diagonal") + F.array_min("places")).over(merged),
            "last_word": F.max(F.col("diagonal") + F.array_max("places") + 1).over(merged),
        })
        .withColumn("cover", F.col("found") / F.col("n_pairs"))
        .withColumn("best", F.max(rank).over(around) == rank)
        .where((F.col("cover") >= MIN_COVER) & F.col("best"))
        .select("key", "label", "exact", "first_word", "last_word", "cover")
    )
    return phrases.unionByName(notices)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the exact phrases:
    how often they stand in the text and their smallest and largest start. ``labels`` adds those of
    notices. ``score`` is the best cover of any span. Without a match counts and score are 0,
    positions null and labels empty; null and empty texts have no words.
    """
    exact = F.col("exact")
    found = find_spans(docs, doc_id, text).groupBy("key").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("cover").alias("score"),
    )
    any_case = WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    counted = docs.select(
        F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("key"),
        F.regexp_count(text_or_empty(text), F.lit(any_case)).cast("long").alias("n_words"),
    )
    return counted.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
