"""The distributed page walk against a sequential keyset walk."""

import datetime as dt
import random

import pytest

from logweave.operators.paging import walk_pages
from logweave.session import configure


def sequential_walk(rows, size):
    """Follow keyset cursors page by page, as a client would.  Rows without a
    time sort first and never follow a cursor."""
    undated = sorted((r for r in rows if r[0] is None), key=lambda r: r[1], reverse=True)
    dated = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1]), reverse=True)
    order = undated + dated
    out, page, cursor = [], 1, None
    while True:
        if cursor is not None and cursor[0] is None:
            return out
        after = order if cursor is None else [
            r for r in dated if r[0] < cursor[0] or (r[0] == cursor[0] and r[1] < cursor[1])
        ]
        chunk = after[: size + 1]
        for pos, r in enumerate(chunk[:size], start=1):
            out.append((page, pos, r[1]))
        if len(chunk) <= size:
            return out
        cursor = chunk[size - 1]
        page += 1


def made_up_rows(seed, n, hot_share):
    """Rows (timestamp, id) with tied times, repeated (time, id) pairs and one
    (time, id) pair holding ``hot_share`` of all rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2026, 7, 1)
    rows = []
    for _ in range(int(n * (1 - hot_share))):
        rows.append((base + dt.timedelta(minutes=rnd.randrange(50)), rnd.randrange(40)))
    rows += [(base + dt.timedelta(minutes=25), 7)] * (n - len(rows))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("size", [1, 3, 7, 50])
@pytest.mark.parametrize("seed,hot,undated", [(1, 0.0, 0), (2, 0.34, 0), (3, 0.0, 5), (4, 0.1, 60)])
def test_walk_matches_sequential(spark, size, seed, hot, undated):
    configure(spark)
    rows = made_up_rows(seed, 600, hot) + [(None, i % 9) for i in range(undated)]
    df = spark.createDataFrame(rows, "timestamp timestamp, id long").repartition(5)
    got = sorted(tuple(r) for r in walk_pages(df, size).collect())
    assert got == sorted(sequential_walk(rows, size))


def test_unique_ids_walk_is_plain_ranking(spark):
    configure(spark)
    base = dt.datetime(2026, 7, 1)
    rows = [(base + dt.timedelta(seconds=i // 3), i) for i in range(2500)]
    df = spark.createDataFrame(rows, "timestamp timestamp, id long")
    got = sorted(tuple(r) for r in walk_pages(df, 1000).collect())
    ranked = sorted(rows, key=lambda r: (r[0], r[1]), reverse=True)
    want = sorted(((i // 1000) + 1, (i % 1000) + 1, r[1]) for i, r in enumerate(ranked))
    assert got == want
