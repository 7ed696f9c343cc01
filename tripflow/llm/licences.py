"""Licences of files, from their own text or from the nearest directory above.

Licence files, file headers and single statements are compared with full
licence texts, standard notices and short statements, by the cosine of sparse
TF-IDF vectors: only the words that a text shares with a template are joined.
A file without a licence of its own inherits that of the licence file in the
closest directory on its path.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.staging import staged
from tripflow.operators.joins import bounded_broadcast

# Full texts and standard notices, one file each, named by licence identifier.
TEXTS = Path(__file__).parent / "licence_texts"
# Licence identifiers and short statements that name them.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("proprietary", "Copyright. All rights reserved."),
    ("proprietary", "All rights reserved."),
]
SIMILAR = 0.6
STATEMENT = "(?i)licen[cs]|copyright|all rights reserved"
LICENCE_FILE = "(?i)(^|/)(licen[cs]e|copying)[^/]*$"
# The comments that a file begins with.
COMMENTS = r"""(?s)^(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:#|//|--|;|%)[^\n]*+))*+"""


def licence_templates(spark: SparkSession) -> DataFrame:
    """Known licences: ``licence`` and ``statement``, several rows for most."""
    texts = [(path.name.removesuffix(".txt").removesuffix(".notice"), path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(STATEMENTS + texts, "licence string, statement string")


def _term_counts(statements: DataFrame) -> DataFrame:
    words = F.filter(F.split(F.lower("statement"), "[^a-z0-9.-]+|[.](?![0-9])"), lambda w: w.rlike("[a-z0-9]"))
    keys = [c for c in statements.columns if c != "statement"]
    return statements.select(*keys, F.explode(words).alias("term")).groupBy(*keys, "term").count()


def _vectors(counts: DataFrame, documents: int, frequencies: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors: the columns of ``counts`` with ``weight``."""
    weight = (1 + F.log("count")) * (1 + F.log((1 + F.lit(documents)) / (1 + F.col("files"))))
    weighted = counts.join(frequencies, "term").withColumn("weight", weight)
    norms = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, "key").withColumn("weight", F.col("weight") / F.col("norm"))


def _closest(statements: DataFrame, templates: DataFrame) -> DataFrame:
    """For each distinct statement (``key``) its closest template, when similar enough."""
    distinct = statements.groupBy("key").agg(F.count("*").alias("uses"), F.any_value("statement").alias("statement"))
    ours = staged(_term_counts(distinct), "statement-terms")
    theirs = staged(_term_counts(templates.withColumn("key", F.xxhash64("licence", "statement"))), "licence-terms")
    seen = ours.select("term", "uses").unionByName(theirs.select("term", F.lit(1).cast("long").alias("uses")))
    frequencies = bounded_broadcast(staged(seen.groupBy("term").agg(F.sum("uses").alias("files")), "term-frequencies"))
    documents = statements.count() + templates.count()
    known = _vectors(theirs, documents, frequencies).select("term", "licence", F.col("key").alias("template"), F.col("weight").alias("other"))
    known = bounded_broadcast(staged(known, "licence-vectors"))
    cosine = _vectors(ours, documents, frequencies).join(known, "term").groupBy("key", "template", "licence")
    cosine = cosine.agg(F.sum(F.col("weight") * F.col("other")).alias("similarity")).where(F.col("similarity") >= SIMILAR)
    best = cosine.groupBy("key").agg(F.max(F.struct("similarity", "licence")).alias("best"))
    return staged(best.select("key", "best.similarity", "best.licence"), "known-statements")


def _statements(files: DataFrame) -> DataFrame:
    """Texts that may state a licence: ``row``, ``path``, ``whole`` (false for single lines), ``statement`` and its ``key``."""
    speaks = lambda text: text.rlike(STATEMENT)
    paragraphs = F.split("text", r"\n\s*\n")
    places = F.filter(F.transform(paragraphs, lambda p, i: F.when(speaks(p), i)), lambda i: i.isNotNull())
    first, last = F.array_min(places), F.array_max(places)
    passage = F.array_join(F.slice(paragraphs, first + 1, last - first + 1), "\n\n")
    whole = F.array(F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")), F.regexp_extract("text", COMMENTS, 0), passage)
    texts = F.transform(F.array_distinct(F.filter(whole, speaks)), lambda t: F.struct(F.lit(True).alias("whole"), t.alias("statement")))
    lines = F.transform(F.filter(F.split("text", "\n"), speaks), lambda t: F.struct(F.lit(False).alias("whole"), t.alias("statement")))
    return files.where(speaks(F.col("text"))).select("row", "path", F.inline(F.concat(texts, lines))).withColumn("key", F.xxhash64("statement"))


def file_licences(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Find the licence of every file (``doc_id``, ``path``, ``text``).

    Compared are whole licence files, the comments that a file begins with, and
    the paragraphs from the first to the last that speaks of a licence, a
    copyright or reserved rights.  Single lines that do so count only when none
    of these is similar to a template.  Of several similar ones the closest
    counts, then the last identifier in the alphabet.  A file without one takes
    that of the licence file in the nearest directory above; of several licence
    files there, the first path's.  ``templates`` (``licence``, ``statement``)
    replaces the known licences.

    Returns one row per file: ``doc_id``, ``path``, ``licence`` (null if none),
    ``similarity`` and ``inherited_from`` (a directory, or null for an own
    statement).  Null and empty texts have no statement, null paths inherit
    nothing, repeated rows repeat, and other columns are ignored.
    """
    if templates is None:
        templates = licence_templates(files.sparkSession)
    numbered = files.select(F.monotonically_increasing_id().alias("row"), "doc_id", "path", "text")
    statements = staged(_statements(numbered), "licence-statements")
    known = bounded_broadcast(_closest(statements, templates))
    own = statements.join(known, "key").groupBy("row", "path").agg(F.max(F.struct("whole", "similarity", "licence")).alias("own"))
    own = staged(own, "own-licences")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    holders = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("directory"))
    holders = holders.agg(F.min(F.struct("path", "own.similarity", "own.licence")).alias("held"))
    rows = numbered.select("row", "doc_id", "path").join(own.select("row", "own"), "row", "left")
    # Directories repeat a lot, so each one is resolved once.
    folders = rows.where("own is null and path is not null").select(directory.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("directory")))
    nearest = (
        folders.select("folder", F.explode(above).alias("up"))
        .select("folder", "up.*")
        .join(holders, "directory")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "directory", "held")).alias("near"))
    )
    return rows.withColumn("folder", directory).join(nearest, "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("own.licence", F.when(F.col("own").isNull(), F.col("near.held.licence"))).alias("licence"),
        F.coalesce("own.similarity", F.when(F.col("own").isNull(), F.col("near.held.similarity"))).alias("similarity"),
        F.when(F.col("own").isNull(), F.col("near.directory")).alias("inherited_from"),
    )
