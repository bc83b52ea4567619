"""Overlapping time blocks flagged as blocks arrive as a stream.

The stream appends every block once to a stored table; its checkpoint makes a restart go
on where the last run stopped.  After that, the user-days that received blocks since the
last published result are evaluated again as a whole.  So the result doesn't depend on how
blocks are spread over files or how late they arrive, and no state is held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators.blocks import block_conflicts
from daytally.sources import snapshots as SN
from daytally.streaming.common import append_all


def block_conflicts_stream(spark: SparkSession, source: str, work: str, block_schema) -> DataFrame:
    """Take in all block files under ``source`` and return the blocks that conflict, as
    ``block_conflicts`` would on the whole table."""
    blocks = append_all(spark, source, work, block_schema)
    done = SN.read_current(spark, work, "runs_evaluated")
    stored = SN.read_current(spark, work, "block_conflicts")
    if done is None:
        found = block_conflicts(blocks)
    else:
        days = blocks.join(done, "run", "left_anti").select("user_id", "date").distinct()
        found = block_conflicts(blocks.join(days, ["user_id", "date"], "left_semi"))
        if stored is not None:
            found = stored.join(days, ["user_id", "date"], "left_anti").unionByName(found)
    SN.publish(found, work, "block_conflicts")
    # Last, so that a stop in between only evaluates the same days again.
    SN.publish(blocks.select("run").distinct(), work, "runs_evaluated")
    return SN.read_current(spark, work, "block_conflicts")
