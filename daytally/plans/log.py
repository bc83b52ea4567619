"""Loading the log and deriving default dates from it.

Jobs never read the wall clock: when no ``as_of`` is given it is the last date the log
holds (daily records, blocks and marks), and an open period starts at its first date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.common import DateLike, to_date
from daytally.sources.tables import read_table

_DATED = ["daily_records", "time_blocks", "habit_records"]


@dataclass
class Log:
    """Lazy handles on one folder of log snapshots and feeds."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def habits(self) -> DataFrame:
        return self.table("habits")

    @property
    def marks(self) -> DataFrame:
        return self.table("habit_records")

    @property
    def blocks(self) -> DataFrame:
        return self.table("time_blocks")

    @property
    def records(self) -> DataFrame:
        return self.table("daily_records")

    def bounds(self) -> tuple[dt.date, dt.date]:
        """First and last date held by records, blocks and marks (one small aggregate)."""
        parts = [self.table(n).select("date") for n in _DATED]
        u = parts[0].unionByName(parts[1]).unionByName(parts[2])
        row = u.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        return row["lo"], row["hi"]

    def as_of(self, as_of: DateLike = None) -> dt.date:
        return to_date(as_of) if as_of is not None else self.bounds()[1]

    def window(self, start: DateLike = None, end: DateLike = None) -> tuple[dt.date, dt.date]:
        """A closed period, open ends filled from the log's own first and last date."""
        if start is not None and end is not None:
            return to_date(start), to_date(end)
        lo, hi = self.bounds()
        return (to_date(start) if start is not None else lo,
                to_date(end) if end is not None else hi)
