"""Per-partition value counts, run inside ``mapInPandas``.

Kept free of other library imports so executors receive it with the task.
"""

from __future__ import annotations

import pandas as pd


def frequent_in_partition(batches, columns: list[str], counters: int):
    """(column, value, local count) for the values that still hold one of ``counters`` counters per column.

    When a batch brings more values than counters, the largest count without a
    counter is taken off all of them. Counts are therefore too low by at most
    the partition's rows / (counters + 1), and values above that share are
    always reported. Memory is the counters and one batch.
    """
    kept = {c: pd.Series(dtype="int64") for c in columns}
    for pdf in batches:
        for c in columns:
            counts = pd.concat([kept[c], pdf[c].value_counts()]).groupby(level=0).sum()
            if len(counts) > counters:
                counts = counts - counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > 0]
            kept[c] = counts
    out = [(c, v, k) for c in columns for v, k in kept[c].items()]
    yield pd.DataFrame(out, columns=["column_name", "value", "local"])
