"""Secrets in texts, with false positives removed by a random forest.

Every long run of key characters with a digit is a candidate, also when a word
holds several.  The forest sees its length, its mix of characters and how often
that changes, how much of it common words cover, the path it was found at and
the words around it, and learns from findings that were labelled before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged

CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
# The forest learns from at most this many labelled findings.
LABELLED_FINDINGS = 50_000
DICTIONARY_WORDS = 200
CONTEXT_WORDS = 3
# What tells a finding from all others.
FINDING = ["doc_id", "position", "place"]


def candidates(docs: DataFrame) -> DataFrame:
    """Possible secrets: ``doc_id``, ``path``, ``position`` (of the word), ``place`` (of the run within it), ``value`` and ``context`` (words around it)."""
    words = docs.select("doc_id", "path", F.split("text", r"\s+").alias("words"))
    near = lambda first, n: F.slice("words", first, n)

    def runs(word: Column, i: Column) -> Column:
        before = near(F.greatest(i - CONTEXT_WORDS + 1, F.lit(1)), F.least(i, F.lit(CONTEXT_WORDS)))
        context = F.transform(F.concat(before, near(i + 2, F.lit(CONTEXT_WORDS))), F.lower)
        found = F.struct(i.alias("position"), context.alias("context"), F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)).alias("runs"))
        return F.when((F.length(word) >= 16) & word.rlike(CANDIDATE), found)

    found = words.select("doc_id", "path", F.inline(F.filter(F.transform("words", runs), lambda r: r.isNotNull())))
    return found.select("doc_id", "path", "position", F.posexplode("runs").alias("place", "value"), "context")


def _common_words(found: DataFrame) -> str:
    """A pattern for the words most frequent around candidates."""
    words = found.select(F.explode("context").alias("word")).where("word rlike '^[a-z]{4,}$'")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return "|".join(sorted((r.word for r in top), key=lambda w: (-len(w), w))) or "(?!)"


def _features(found: DataFrame, dictionary: str) -> DataFrame:
    value = F.col("value")
    share = lambda pattern: 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    return found.withColumns(
        {
            "length": F.length(value).cast("double"),
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "hexadecimal": share("[0-9a-fA-F]"),
            "transitions": F.size(F.split(value, "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])")) / F.length(value),
            "words_cover": 1 - F.length(F.regexp_replace(F.lower(value), dictionary, "")) / F.length(value),
            "path_words": F.split(F.lower(F.coalesce("path", F.lit(""))), "[^a-z]+"),
        }
    )


def train_filter(found: DataFrame, labelled: DataFrame, dictionary: str) -> PipelineModel:
    """Fit the forest on findings with a label; ``labelled`` has ``doc_id``, ``position``, ``place`` and ``is_secret`` (0 or 1)."""
    known = labelled.where("is_secret is not null").groupBy(*FINDING).agg(F.max("is_secret").cast("double").alias("label"))
    rows = _features(found.join(known, FINDING), dictionary)
    sample = rows.orderBy(F.xxhash64(*FINDING)).limit(LABELLED_FINDINGS)
    numbers = ["length", "digits", "upper", "hexadecimal", "transitions", "words_cover"]
    stages = [
        HashingTF(inputCol="context", outputCol="context_vector", numFeatures=128, binary=True),
        HashingTF(inputCol="path_words", outputCol="path_vector", numFeatures=32, binary=True),
        VectorAssembler(inputCols=[*numbers, "context_vector", "path_vector"], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=8, seed=17),
    ]
    return Pipeline(stages=stages).fit(sample)


def find_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score all candidates in ``docs`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``position``, ``place``, ``value``, ``score``
    and ``is_secret``, one row per candidate.  Null and empty texts have none; a
    null path counts as empty; repeated documents repeat their findings; other
    columns are ignored.  Without labelled findings of any candidate nothing
    can be told apart, so every candidate counts as a secret with score 1.
    """
    found = staged(candidates(docs), "secret-candidates")
    columns = ["doc_id", "path", "position", "place", "value"]
    if found.join(labelled.where("is_secret is not null"), FINDING, "left_semi").isEmpty():
        return found.select(*columns, F.lit(1.0).alias("score"), F.lit(1).alias("is_secret"))
    dictionary = _common_words(found)
    scored = train_filter(found, labelled, dictionary).transform(_features(found, dictionary))
    last = F.element_at(vector_to_array("probability"), -1)
    return scored.select(*columns, F.when(F.size(vector_to_array("probability")) > 1, last).otherwise(0.0).alias("score"), F.col("prediction").cast("int").alias("is_secret"))
