"""What several corpus operators share: text functions over Arrow batches and stable splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_column(fn: Callable[[list[str]], pd.DataFrame | pd.Series], schema: str) -> Callable[[Column], Column]:
    """A column function that hands whole texts to ``fn`` in batches; null texts are empty.

    ``schema`` is a struct (``fn`` returns a frame) or a single type (a series)."""
    if ":" in schema or " " in schema:
        def run(texts: pd.Series) -> pd.DataFrame:
            return fn([t or "" for t in texts])
    else:
        def run(texts: pd.Series) -> pd.Series:
            return fn([t or "" for t in texts])
    return F.pandas_udf(run, schema)


def blocks_by_length(texts: list[str], characters: int) -> Iterator[list[str]]:
    """Consecutive runs of texts, each of about ``characters`` in total, so that working
    arrays stay small whatever the batch holds.  A longer text forms a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > characters:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def fold_of(key: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds`` (null for null keys)."""
    return F.crc32(key.cast("string").cast("binary")) % folds
