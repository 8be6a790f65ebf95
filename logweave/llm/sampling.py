"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, strata: list[str], per_stratum: int) -> list[Row]:
    """Up to ``per_stratum`` rows of each stratum, in a fixed random order.

    Rows are ordered by a digest of their contents, so the same rows give the
    same sample however they are stored.  Only digests are ranked: the first
    step finds the largest digest to take in each stratum (each task passes on
    no more than ``per_stratum`` of them), the second reads those rows.
    """
    marked = rows.withColumn("sample_order", F.xxhash64(*rows.columns))
    place = Window.partitionBy(*strata).orderBy("sample_order")
    first = marked.select(*strata, "sample_order").distinct().withColumn("place", F.row_number().over(place))
    limits = first.where(F.col("place") <= per_stratum).groupBy(*strata).agg(F.max("sample_order").alias("last")).collect()
    wanted = F.lit(False)
    for limit in limits:
        same = F.lit(True)
        for name in strata:
            same &= F.col(name).eqNullSafe(F.lit(limit[name]))
        wanted |= same & (F.col("sample_order") <= limit["last"])
    return marked.where(wanted).dropDuplicates(["sample_order"]).orderBy("sample_order").drop("sample_order").collect()


def sample_texts(docs: DataFrame, labels: DataFrame, strata: list[str], per_stratum: int, id_column: str, column: str, longest: int) -> list[Row]:
    """``(id, *strata, text)`` of a bounded sample of labelled documents.

    Only ids and labels are ranked; then the sampled ones, a fixed number of
    rows, are sent to the documents.  Documents without text or with more than
    ``longest`` characters are left out.
    """
    schema = labels.select(id_column, *strata).schema
    chosen = sample_rows(labels.select(id_column, *strata).where(F.col(id_column).isNotNull()), strata, per_stratum)
    few = F.broadcast(docs.sparkSession.createDataFrame(chosen, schema))
    texts = docs.select(id_column, column).where(F.length(column) <= longest)
    return texts.join(few, id_column).select(id_column, *strata, column).orderBy(id_column, *strata, column).collect()
