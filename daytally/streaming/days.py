"""Daily-record patches applied as they arrive as a stream.

Changes can arrive out of seq order and more than once.  The stream appends them to a
stored feed, exactly once over restarts; the feed as a whole is then applied in seq order
to the stored records.  Only user-days with changes are replayed, so the final records and
the rejected changes equal those of a batch application, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.changes import Applied, apply_day_changes
from daytally.streaming.common import append_all


def day_changes_stream(spark: SparkSession, records: DataFrame, source: str, work: str,
                       change_schema, as_of) -> Applied:
    """Take in all change files under ``source`` and apply every change seen so far."""
    changes = append_all(spark, source, work, change_schema).drop("run")
    return apply_day_changes(records, changes, as_of)
