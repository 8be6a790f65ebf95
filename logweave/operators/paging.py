"""Walk every page of a newest-first keyset search.

Pages hold ``size`` rows in (timestamp desc, id desc) order.  Each page after
the first holds the rows strictly after the previous page's last
``(timestamp, id)``; so when several rows share that exact position, the
copies that did not fit on the page are skipped.  With unique ids the pages
simply cut the sorted matches every ``size`` rows.

The walk is sequential in principle: where a page ends decides where the next
one starts.  It is computed without a driver loop over pages:

1. Matches collapse to distinct positions with their multiplicity (partial
   aggregation, so a position repeated by a third of the rows is one row).
2. Positions are range-partitioned and sorted (see :mod:`ranking`).
3. Each partition summarises itself as a state machine over "rows already on
   the current page" (``0 .. size-1``): for every entry state, the exit state
   and the number of pages it closes.  The summary has ``size`` entries per
   partition, whatever the partition's size; a partition without repeated
   positions sends only its row count, since its walk is plain counting.
4. The Spark driver chains these summaries in partition order, which gives every
   partition its entry state and the number of pages before it.
5. Each partition labels its rows with page and position, in parallel.

Steps 3 and 5 stream Arrow batches through ``mapInPandas`` with numpy; a page
boundary is found with a binary search on running row counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.ranking import PART, sorted_partitions, with_positions
from logweave.operators.search import newest_first_order
from logweave.session import ship_package

def _advance(counts: np.ndarray, states: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk positions with row ``counts`` from each entry state.

    Returns each chain's exit state and the number of pages it closed.
    """
    bounds = np.concatenate(([0], np.cumsum(counts)))
    n_keys = len(counts)
    total = bounds[-1]
    state = states.astype(np.int64).copy()
    start = np.zeros(len(state), dtype=np.int64)
    closed = np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while active.size:
        target = bounds[start[active]] + (size - state[active])
        nxt = np.searchsorted(bounds, target, side="left")
        done = nxt > n_keys
        fin = active[done]
        state[fin] = state[fin] + total - bounds[start[fin]]
        go = active[~done]
        closed[go] += 1
        start[go] = nxt[~done]
        state[go] = 0
        active = go
    return state, closed


def _summaries(size: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = np.arange(size, dtype=np.int64)
        closed = np.zeros(size, dtype=np.int64)
        part = None
        rows = 0
        repeated = False
        for batch in batches:
            if batch.empty:
                continue
            part = int(batch[PART].iloc[0])
            counts = batch["m"].to_numpy(np.int64)
            rows += int(counts.sum())
            repeated = repeated or bool((counts > 1).any())
            states, more = _advance(counts, states, size)
            closed += more
        if part is None:
            return
        if repeated:
            yield pd.DataFrame({PART: [part], "rows": [rows], "exit": [states.tolist()], "closed": [closed.tolist()]})
        else:
            # Without repeated positions the walk is plain counting, so the
            # row count alone describes the partition.
            yield pd.DataFrame({PART: [part], "rows": [rows], "exit": [None], "closed": [None]})

    return summarise


def _labeller(size: int, entries: dict[int, tuple[int, int]]):
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = page = None
        for batch in batches:
            if batch.empty:
                continue
            if state is None:
                state, before = entries[int(batch[PART].iloc[0])]
                page = before + 1
            counts = batch["m"].to_numpy(np.int64)
            bounds = np.concatenate(([0], np.cumsum(counts)))
            n_keys = len(counts)
            emitted = counts.copy()
            seg_start, seg_end, seg_pages, seg_first = [], [], [], []
            pos = 0
            while True:
                target = bounds[pos] + (size - state)
                nxt = int(np.searchsorted(bounds, target, side="left"))
                seg_start.append(pos)
                seg_end.append(min(nxt, n_keys))
                seg_pages.append(page)
                seg_first.append(state + 1)
                if nxt > n_keys:
                    state = state + int(bounds[n_keys] - bounds[pos])
                    break
                emitted[nxt - 1] = target - bounds[nxt - 1]
                page += 1
                state = 0
                pos = nxt
                if pos == n_keys:
                    break
            done = np.concatenate(([0], np.cumsum(emitted)))
            seg_rows = done[np.asarray(seg_end)] - done[np.asarray(seg_start)]
            row_pages = np.repeat(np.asarray(seg_pages), seg_rows)
            seg_row_start = done[np.asarray(seg_start)]
            positions = np.arange(int(done[-1])) - np.repeat(seg_row_start - np.asarray(seg_first), seg_rows)
            ids = np.repeat(batch["id"].to_numpy(np.int64), emitted)
            yield pd.DataFrame(
                {"page": row_pages.astype(np.int32), "position": positions.astype(np.int32), "id": ids}
            )

    return label


def walk_pages(matches: DataFrame, size: int = 1000) -> DataFrame:
    """``page, position, id`` for every row a full keyset page walk returns.

    ``matches`` needs ``timestamp`` and ``id`` columns.  Rows without a
    timestamp sort first (descending order with NULLs first) and can only be
    returned on the first page: no cursor has rows "after" it among them, and
    a first page that ends on such a row ends the walk.
    """
    if size < 1:
        raise ValueError("page size must be positive")
    ship_package()
    undated = matches.where(F.col("timestamp").isNull()).select("id")
    n_undated = undated.count()
    first_page = None
    if n_undated:
        numbered = with_positions(undated, [F.col("id").desc()]).where(F.col("position") <= F.lit(size))
        first_page = numbered.select(F.lit(1).alias("page"), "position", "id")
        if n_undated >= size:
            return first_page

    dated = matches.where(F.col("timestamp").isNotNull())
    keys = dated.groupBy("timestamp", "id").agg(F.count(F.lit(1)).alias("m"))
    tagged = sorted_partitions(keys, newest_first_order())
    summaries = (
        tagged.select(PART, "m")
        .mapInPandas(_summaries(size), f"{PART} int, rows bigint, exit array<bigint>, closed array<bigint>")
        .collect()
    )
    entries: dict[int, tuple[int, int]] = {}
    state, pages = n_undated, 0
    for row in sorted(summaries, key=lambda r: r[PART]):
        entries[row[PART]] = (state, pages)
        if row["exit"] is None:
            state, pages = (state + row["rows"]) % size, pages + (state + row["rows"]) // size
        else:
            state, pages = row["exit"][state], pages + row["closed"][state]
    walked = tagged.select(PART, "id", "m").mapInPandas(
        _labeller(size, entries), "page int, position int, id bigint"
    )
    return walked if first_page is None else first_page.unionByName(walked)
