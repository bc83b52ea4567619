"""Ordered replay of change feeds inside Spark tasks.

Some merges depend on order: whether a change is accepted depends on the state earlier
changes of the same key left.  Rows are hash-partitioned by key and sorted by key and
sequence within each partition, so each task walks every key's rows exactly once, in
order, in a single pass over Arrow batches (a key whose rows span two batches is
carried over).  Only the state of the current key is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def replay_groups(df: DataFrame, keys: list[str], order: list[str],
                  fold: Callable[[list[dict]], Iterable[tuple]], schema: str,
                  out_columns: list[str]) -> DataFrame:
    """Apply ``fold`` to the rows of every key, in ``order``; ``fold`` receives the
    key's rows as dicts and yields output tuples matching ``out_columns``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: list[dict] = []
        current = None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if current is not None and k != current:
                    out.extend(fold(carry))
                    carry = []
                current = k
                carry.append(row)
            if out:
                yield pd.DataFrame(out, columns=out_columns)
        if carry:
            yield pd.DataFrame(list(fold(carry)), columns=out_columns)

    parts = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return parts.mapInPandas(run, schema)


def scan_groups(df: DataFrame, keys: list[str], order: list[str], start: Callable[[], Any],
                step: Callable[[Any, Any], tuple | None], schema: str) -> DataFrame:
    """Walk the rows of every key in ``order`` and keep nothing but the key's state.

    ``start`` makes a fresh state; ``step`` updates it with a row (a named tuple) and returns
    an output row, or None."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for key, row in zip(batch[keys].itertuples(index=False, name=None), batch.itertuples(index=False), strict=True):
                if key != current:
                    current, state = key, start()
                out.append(step(state, row))
            yield pd.DataFrame([row for row in out if row is not None], columns=columns)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def none_if_nan(v):
    """pandas turns NULL numbers into NaN and NULL timestamps into NaT."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        return v
    return v
