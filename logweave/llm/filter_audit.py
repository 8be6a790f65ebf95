"""How document filters interact: what each removes after, before and without the others.

Every document's failures are a set of filters.  Whether its text repeats that of a
document with a smaller id is found by joining documents with themselves on hash and
text; the other failures are conditions on the text alone.  Both sides meet per
document, and documents are then counted per combination of failures.  All orders of
the filters follow from these few counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions on a text, by filter: A under 200 words, B under half of the
    words distinct, C more than 3 % capital letters, D any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(texts: DataFrame, folder: str) -> DataFrame:
    """Rows of ``texts`` (``id, hash, text``) whose text also belongs to a smaller id.

    The other side of the join holds each text that occurs more than once, with its
    smallest id.  It is written to ``folder`` first, so that Spark knows its size and
    can divide the rows of a very frequent text among tasks.
    """
    repeated = texts.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.count("*").alias("rows"))
    repeated.where(F.col("rows") > 1).drop("rows").write.parquet(folder)
    firsts = texts.sparkSession.read.parquet(folder).alias("f")
    same = (F.col("t.hash") == F.col("f.hash")) & (F.col("t.text") == F.col("f.text"))
    return texts.alias("t").join(firsts, same & (F.col("f.first_id") < F.col("t.id")), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Documents per ``part`` (language) and ``failed``, a number with bit i set when
    filter i fails: ``documents, good, toxic``."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    texts = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    alone = sum((F.when(fails, bits[name]).otherwise(0) for name, fails in text_failures(F.col("text")).items()), F.lit(0))
    copies = later_copies(texts.select("id", "hash", "text"), folder)
    failures = texts.select("id", "hash", "part", alone.alias("failed")).unionByName(
        copies.select("id", "hash", F.lit(None).cast("string").alias("part"), F.lit(bits["E"]).alias("failed"))
    )
    per_document = failures.groupBy("id", "hash").agg(F.min("part").alias("part"), F.bit_or("failed").alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return per_document.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"),
        *(F.coalesce(F.sum(mark), F.lit(0)).alias(mark) for mark in ("good", "toxic")),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """One row per part, order of the five filters, and step.

    ``docs`` has ``doc_id, text, lang`` and ``labels`` has ``doc_id, quality, toxic``;
    other columns are ignored.  A part is a language; documents without one form the
    part ``""``.  A null text is empty.  Rows that repeat both id and text are one
    document; repeated labels count when any of them is 1.  No documents give no
    rows.  ``folder`` must not exist; it takes the texts that occur more than once.

    Columns: ``kept`` documents after the step; ``removed`` in it; ``redundant``, which
    fail its filter but were removed before; ``unique_fails``, which fail no other
    filter; ``good_lost`` and ``toxic_lost`` among the removed; ``shapley``, what the
    filter removes summed over all orders.
    """
    counts = failure_counts(docs, labels, folder)
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "filter")
    )

    def fails(name: str) -> Column:
        return F.col("failed").bitwiseAND(1 << FILTERS.index(name)) != 0

    # The step that removes a document is the first whose filter it fails.
    step, out = F.col("before") + 1, len(FILTERS) + 1
    removed_in = F.least(*(F.when(fails(name), F.instr("filter_order", name)).otherwise(out) for name in FILTERS))
    failing = F.bit_count("failed")
    here = F.lit(False)
    for name in FILTERS:
        here |= (F.col("filter") == name) & fails(name)

    def total(condition: Column, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("bigint")

    # Each of a document's failing filters comes first in an equal share of the orders.
    share = F.when(here, F.col("documents") * (factorial(len(FILTERS)) / failing).cast("bigint")).otherwise(0)
    return steps.groupBy("part", "filter_order", step.cast("int").alias("step")).agg(
        total(removed_in > step).alias("kept"),
        total(removed_in == step).alias("removed"),
        total(here & (removed_in < step)).alias("redundant"),
        total(here & (failing == 1)).alias("unique_fails"),
        total(removed_in == step, "good").alias("good_lost"),
        total(removed_in == step, "toxic").alias("toxic_lost"),
        F.sum(share).cast("bigint").alias("shapley"),
    )
