"""How document filters interact when they run in any order.

A row is described by its mask, the set of filters that it fails.  The orders
of the filters are numbered lexicographically (by the rank of their Lehmer
code), so all orders that begin alike are neighbours.  A mask is removed at a
step by one filter in all orders that begin with filters it passes and go on
with that filter: one interval of ranks.  Counts are added where an interval
begins and taken off where it ends; running sums over the ranks then give every
order's removals, whatever the number of rows.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.staging import documents, staged

# Word separators: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """``mask``, ``step``, ``first`` and ``end``: the mask goes at that step in the orders ranked from first to before end.

    Bit ``i`` of a mask stands for filter ``i``; steps count from 1.
    """
    found = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        # Beginnings in lexicographic order cover the ranks one after another.
        for place, begin in enumerate(permutations(range(filters), step)):
            others = [i for i in range(filters) if i not in begin]
            for size in range(len(others) + 1):
                for also in combinations(others, size):
                    mask = sum(1 << i for i in (begin[-1], *also))
                    found.append((mask, step, place * width, (place + 1) * width))
    return found


def filter_orders(counts: DataFrame, letters: str, measures: list[str]) -> DataFrame:
    """What each filter removes at each step of every order.

    ``counts`` has one row per ``part`` and ``mask`` (bit ``i``: fails the
    filter of letter ``i``) with ``rows`` and the further long columns
    ``measures``; masks without rows may be absent.  Returns, for each part,
    ``filter_order`` and ``step``: ``kept`` rows after the step, rows
    ``removed`` there, ``redundant`` rows that fail the step's filter but went
    earlier, ``unique_fails`` (rows failing that filter only), ``<measure>_lost``
    of the removed rows, and ``shapley``, the filter's removals summed over all
    orders.
    """
    spark = counts.sparkSession
    n = len(letters)
    sums = ["rows", *measures]
    orders = ["".join(order) for order in permutations(letters)]
    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, end int")
    ends = counts.join(F.broadcast(intervals), "mask").select(
        "part",
        "step",
        F.inline(
            F.array(
                F.struct(F.col("first").alias("rank"), *[F.col(c).alias(c) for c in sums]),
                F.struct(F.col("end").alias("rank"), *[(-F.col(c)).alias(c) for c in sums]),
            )
        ),
    )
    changes = ends.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in sums])
    fails = lambda i: F.col("mask").bitwiseAND(1 << i) != 0
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    totals = counts.groupBy("part").agg(
        F.sum("rows").alias("total"),
        F.array(*[total(F.when(fails(i), F.col("rows"))) for i in range(n)]).alias("failing"),
        F.array(*[total(F.when(F.col("mask") == 1 << i, F.col("rows"))) for i in range(n)]).alias("only"),
    )
    grid = totals.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))).withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))
    )
    up_to = Window.partitionBy("part", "step").orderBy("rank")
    summed = grid.join(changes, ["part", "step", "rank"], "left").withColumns(
        {f"at_{c}": F.coalesce(F.sum(c).over(up_to), F.lit(0)) for c in sums}
    )
    named = summed.withColumn("filter_order", F.get(F.lit(orders), F.col("rank"))).withColumn(
        "filter", F.substring("filter_order", F.col("step"), F.lit(1))
    )
    number = F.instr(F.lit(letters), F.col("filter")) - 1
    steps = Window.partitionBy("part", "rank").orderBy("step")
    return named.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("at_rows").over(steps)).alias("kept"),
        F.col("at_rows").alias("removed"),
        (F.get("failing", number) - F.col("at_rows")).alias("redundant"),
        F.get("only", number).alias("unique_fails"),
        *[F.col(f"at_{c}").alias(f"{c}_lost") for c in measures],
        F.sum("at_rows").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def _failed_by_text(text: Column) -> Column:
    """Mask of the filters that look at one text alone.

    In this order: under 200 words; under half of the words distinct; over 2 %
    capital letters; any of the characters ``#$%&*|``.
    """

    def of_words(words: Column) -> Column:
        short = F.size(words) < 200
        repetitive = 2 * F.size(F.array_distinct(words)).cast("long") < F.size(words)
        return short.cast("int") + 2 * repetitive.cast("int")

    words = F.array_remove(F.split(text, BLANKS), "")
    # The lambda's argument gives the words a name, so the text is split once.
    by_words = F.get(F.transform(F.array(words), of_words), F.lit(0))
    loud = 50 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > F.length(text)
    return by_words + 4 * loud.cast("int") + 8 * text.rlike(r"[#$%&*|]").cast("int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of five document filters in all 120 orders, per source.

    Filters A to D are those of one text alone: under 200 words; under half of
    the words distinct; over 2 % capital letters; any of ``#$%&*|``.  Filter E
    fails texts that equal the text of a smaller ``doc_id`` anywhere in
    ``docs``, removed or not.  See ``filter_orders`` for the columns; ``part``
    is the source, and ``good_lost`` and ``toxic_lost`` count removed rows
    labelled with ``quality`` or ``toxic`` 1.

    Null texts count as empty and null sources as the empty one.  Rows without
    a ``doc_id`` come after all others.  Rows of the same ``doc_id`` and text
    don't make each other fail.  A document labelled twice has a label if
    either row says so.  Other columns are ignored; no rows give no result.
    """
    text = F.coalesce("text", F.lit(""))
    has = lambda c: F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0))
    known = labels.groupBy("doc_id").agg(has("quality").alias("good"), has("toxic").alias("toxic"))
    described = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), _failed_by_text(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    flags = described.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = staged(flags.groupBy("doc_id", "digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("rows")), "filter-flags")
    # The first row of every text passes the last filter.  Joining on the text and
    # the document spreads the copies of a frequent text over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    passing = rows.join(first.withColumnRenamed("digest", "of"), (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")

    def per_mask(of: DataFrame, sign: int, bit: int) -> DataFrame:
        count = lambda c: (sign * F.sum(F.col("rows") * c)).alias
        summed = of.groupBy("part", "mask").agg(count(F.lit(1))("rows"), count(F.col("good"))("good"), count(F.col("toxic"))("toxic"))
        return summed.withColumn("mask", F.col("mask") + bit)

    # All rows fail the last filter but for the passing ones, which move to the mask without it.
    moved = per_mask(rows, 1, 16).unionByName(per_mask(passing, -1, 16)).unionByName(per_mask(passing, 1, 0))
    counts = staged(moved.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")]), "filter-masks")
    return filter_orders(counts, "ABCDE", ["good", "toxic"])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of the ``documents`` table."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
