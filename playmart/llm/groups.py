"""Reading sorted partitions group by group inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group of equal ``keys``.

    The batches must be sorted by ``keys``, which hold no nulls.  So a task holds
    a few groups at a time and not its whole partition.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        last = table.slice(len(table) - 1)
        same = None
        for key in keys:
            equal = pc.equal(table[key], last[key][0])
            same = equal if same is None else pc.and_(same, equal)
        start = int(np.flatnonzero(same.to_numpy())[0])  # of the group that may go on
        if start:
            yield table.slice(0, start)
            held = table.slice(start).combine_chunks().to_batches()
            size = len(table) - start
        rows = max(rows, size * 2)  # a group that fills the table is looked at again only when it has doubled
    if size:
        yield pa.Table.from_batches(held)
