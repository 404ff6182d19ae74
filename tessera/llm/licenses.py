"""Find license notices in documents by diagonal voting.

Every run of three words in a document is joined by hash to its places in the
license templates. A match at document word p and template word t votes for the
diagonal p - t: words copied in order vote for the same one, and an inserted or
missing word moves the votes to a neighbouring diagonal. Votes of neighbouring
diagonals that follow each other are merged into spans, and a span counts when the
words it really shares with the template cover enough of it.

Short phrases are templates too; they must match in full, on one diagonal.

The templates are a fixed list, so their word runs are broadcast. The document
side is never shuffled; only votes are. Null and empty texts have no words and no
labels. Repeated rows are reported once each. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

RUN = 3
# Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Openings and notices of common public licenses, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z in lower case.

    ``lower`` would turn two non-ASCII letters, the Kelvin sign and the dotted capital
    I, into ASCII ones; they are set aside first.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")), F.lit("İ"), F.lit("å"))
    return F.regexp_extract_all(F.lower(plain), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"), F.lit(0))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of words of the templates: template, label, exact, n_runs, place, gram."""
    rows = [(i, label, exact, text) for i, (text, label, exact) in enumerate(
        [(t, k, True) for t, k in phrases.items()] + [(t, k, False) for t, k in notices.items()])]
    texts = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    split = texts.withColumn("w", words(F.col("text")))
    return split.select("template", "label", "exact", (F.size("w") - RUN + 1).alias("n_runs"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("w") - RUN + 1), lambda i: F.array_join(F.slice("w", i, RUN), " "))).alias("place", "gram")
    ).withColumn("hash", F.xxhash64("gram"))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  coverage: float = 0.6, drift: int = 4) -> DataFrame:
    """Verified license spans of documents (row, w): row, label, exact, first_word, last_word, score.

    ``drift`` is how far neighbouring diagonals may lie apart; ``coverage`` is the share
    of a notice's word runs that must stand in the span, in full for phrases.
    """
    runs = template_runs(docs.sparkSession, phrases, notices)
    at = docs.select("row", "w", F.posexplode("w").alias("p", "first")).where(F.col("p") <= F.size("w") - RUN)
    gram = F.concat_ws(" ", "first", *[F.expr(f"w[p + {k}]") for k in range(1, RUN)])
    votes = at.select("row", "p", gram.alias("words")).withColumn("key", F.xxhash64("words")).join(
        F.broadcast(runs), (F.col("key") == F.col("hash")) & (F.col("words") == F.col("gram")))
    diagonals = votes.groupBy("row", "template", "label", "exact", "n_runs", (F.col("p") - F.col("place")).alias("diagonal")).agg(
        F.min("p").alias("from_word"), F.max("p").alias("to_word"), F.count(F.lit(1)).alias("votes"))
    full = diagonals.where("exact and votes = n_runs").select(
        "row", "label", "exact", F.col("diagonal").alias("first_word"), F.col("diagonal").alias("last_word"), F.lit(1.0).alias("score"))
    along = Window.partitionBy("row", "template").orderBy("diagonal", "from_word")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > drift) | (
        F.abs(F.col("from_word") - F.lag("to_word").over(along)) > F.col("n_runs"))
    merged = (
        diagonals.where("not exact").withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "exact", "n_runs", "span")
        .agg(F.min("from_word").alias("first_word"), F.max("to_word").alias("last_word"), F.sum("votes").alias("votes"))
    )
    shared = F.least(F.lit(1.0), F.col("votes") / F.greatest("n_runs", F.col("last_word") - F.col("first_word") + 1))
    return full.unionByName(merged.withColumn("score", shared).where(F.col("score") >= coverage).select(full.columns))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base``, ``first_word`` and ``last_word`` are the number of phrase places and
    their smallest and largest word position; ``score`` is the best span's share of
    its template.
    """
    checkpoint_root(docs.sparkSession)
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("w"))
    exact = F.col("exact")
    spans = license_spans(split).groupBy("row").agg(
        F.count(F.when(exact, 1)).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("last_word"))).alias("last_word"),
        F.collect_set(F.when(exact, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("score").alias("score"))
    joined = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c)
    return split.select("row", "doc_id", F.size("w").cast("long").alias("n_words")).join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
