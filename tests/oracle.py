"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows compare as multisets.  Instants compare as epoch microseconds, JSON text
columns as parsed JSON, arrays as tuples.
"""

from __future__ import annotations

import collections
import json
import os
import re

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_COLUMNS = {"attributes", "attributes_json", "entry"}
TABLES = ("stored_logs", "minute_counts", "log_requests", "search_args", "histogram_args", "events", "documents", "labels")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list | tuple):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, column) for v in value.values())  # a struct
    if hasattr(value, "asDict"):
        return tuple(_norm(v, column) for v in value)
    return value


def spark_rows(df: DataFrame) -> collections.Counter:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    names = df.columns
    return collections.Counter(
        tuple(_norm(v, n) for v, n in zip(row, names, strict=True)) for row in df.select(*cols).collect()
    )


def duck_rows(sql: str, root: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    ts_cols = [n for n, t in zip(names, types, strict=True) if re.match(r"TIMESTAMP", t)]
    select = ", ".join(
        f'epoch_us("{n}") AS "{n}"' if n in ts_cols else f'"{n}"' for n in names
    )
    rows = con.execute(f"SELECT {select} FROM ({sql})").fetchall()
    return collections.Counter(tuple(_norm(v, n) for v, n in zip(row, names, strict=True)) for row in rows)


def diff(spark_df: DataFrame, sql: str, root: str) -> str:
    """Empty when both sides agree; otherwise a short description."""
    left = spark_rows(spark_df)
    right = duck_rows(sql, root)
    if left == right:
        return ""
    only_spark = left - right
    only_duck = right - left
    return (
        f"spark={sum(left.values())} duckdb={sum(right.values())}; "
        f"only spark {sum(only_spark.values())}: {list(only_spark)[:3]}; "
        f"only duckdb {sum(only_duck.values())}: {list(only_duck)[:3]}"
    )
