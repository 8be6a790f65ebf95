"""Exact duplicates found by sorting documents by their content.

Spark samples splitters and deals the normalised texts into ranges, sorts each
range with spilling to disk, and so puts equal texts next to each other.  Whole
texts are compared with their neighbours; of a run of equal ones the row with the
smallest id comes first and stays.

Splitters pass through the driver, so they hold the first characters of a text and
a digest of all of it, never a whole text.  Each text's rows are further dealt to
as many shares as there are ranges, by a hash of the id: a text that makes up a
third of the corpus is sorted by many tasks.  The shares of a text meet again as
one short row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPLITTER_CHARACTERS = 32


def mark_copies(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after every run of white space is
    replaced by one space.  A null text is empty, and empty texts are equal.  Rows
    that repeat an id with an equal text count one by one, and one of them stays.
    A row without an id stays only in a group without any.  No rows give no rows;
    other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = F.regexp_replace(F.coalesce(F.col(column), F.lit("")), WHITE_SPACE, " ")
    texts = docs.select(F.col(id_column).alias("id"), content.alias("content")).select(
        "id", "content", F.substring("content", 1, SPLITTER_CHARACTERS).alias("head"),
        F.unhex(F.sha2("content", 256)).alias("digest"), F.pmod(F.xxhash64("id"), F.lit(ranges)).alias("share"),
    )
    # The ranges hold equal texts of one share together, so the window needs no further exchange.
    dealt = texts.repartitionByRange(ranges, "head", "digest", "share")
    equal = Window.partitionBy("head", "digest", "share", "content").orderBy(F.asc_nulls_last("id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = dealt.select(
        "id", "digest", "share", F.row_number().over(equal).alias("place"), F.count("*").over(whole).alias("copies")
    ).checkpoint()
    shares = Window.partitionBy("digest")
    groups = marked.where(F.col("place") == 1).select(
        "digest", "share", F.min("id").over(shares).alias("keep_id"), F.sum("copies").over(shares).alias("group_size")
    )
    return marked.join(groups, ["digest", "share"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
