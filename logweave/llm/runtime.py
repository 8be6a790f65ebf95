"""Session settings, table readers and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.session import configure, ship_package

# - batches handed to Python hold about two megabytes of text, however long documents are;
# - rows with arrays are read one by one, not thousands at once, as each may hold megabytes;
# - shuffle files go when the write that needed them is done, so a job of several
#   steps needs the disk of its largest step only.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the corpus operators rely on."""
    configure(spark)
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package()
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from the concatenated values and each row's length."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with further columns at its end."""
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )


def filled_texts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Each batch with the values of its text column, null as an empty text."""
    for batch in batches:
        yield batch, [text or "" for text in batch.column(column).to_pylist()]
