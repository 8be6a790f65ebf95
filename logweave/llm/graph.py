"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpoint_root


def link_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links beside the smallest node of its component, without
    those that are the smallest themselves."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], least)
            np.minimum.at(root, side, least)
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def contracted(links: DataFrame) -> DataFrame:
    """The links with those that close a circle within a partition left out."""

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            kept = np.stack(link_forest(*np.concatenate([kept, new], 1)))
        yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(kept[1])], ["a", "b"])

    return links.mapInArrow(forest, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of links ``a, b`` (both longs), where the
    component is the smallest node that can be reached.

    In each round every node is tied to the smallest of its neighbours and
    itself: first the larger neighbours, then the smaller ones.  That leaves a
    star around each component's smallest node after few rounds.  Smallest
    neighbours are found with partial aggregation, so a node may have a large
    part of all links.  Null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    ends = (F.col("a") > F.col("b"), F.col("a"), F.col("b"))
    larger_first = lambda frame: frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b")).distinct()
    stars = larger_first(contracted(links.where(ends[1].isNotNull() & ends[2].isNotNull()))).checkpoint()
    before = None
    while True:
        # The sum over the links tells whether a round has changed any.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours go to the smallest one.
        stars = larger_first(both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Then each node keeps its smallest neighbour and hands it the others.
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        handed = stars.join(least, "a")
        stars = larger_first(handed.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.toDF("a", "b"))).checkpoint()
