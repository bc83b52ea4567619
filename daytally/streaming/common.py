"""Stream sources and sinks shared by the streaming jobs.

A stream reads a folder of Parquet files; ``deliver_in_order`` backfills such a folder
from a table, slice by slice in stamp order, so a stream can be replayed from a
snapshot.  Sinks are append-only Parquet folders with a checkpoint; every emitted row
carries a per-key version, and the current result is the latest version per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def deliver_in_order(df: DataFrame, stamp: str, folder: str, slices: int = 4) -> str:
    """Write ``df`` under ``folder`` as ``slices`` sub-folders in ``stamp`` order (the
    rows themselves are unchanged).  Cut points come from approximate quantiles of the
    stamp, so no task sorts the whole table."""
    micros = F.unix_micros(F.col(stamp).cast("timestamp"))
    keyed = df.withColumn("_t", micros)
    probs = [i / slices for i in range(1, slices)]
    cuts = keyed.approxQuantile("_t", probs, 0.001) if slices > 1 else []
    bounds = [None, *cuts, None]
    for i in range(slices):
        part = keyed
        if bounds[i] is not None:
            part = part.where(F.col("_t") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("_t") < F.lit(bounds[i + 1]))
        part.drop("_t").write.mode("overwrite").parquet(f"{folder}/slice-{i:05d}")
    return folder


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder}/slice-*"))


def run_to_end(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available in as many micro-batches as the source gives,
    appending to a Parquet sink; the checkpoint makes a restart resume exactly."""
    q = (stream.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def append_all(spark: SparkSession, source: str, work: str, schema) -> DataFrame:
    """Append all rows not yet taken in from the files under ``source`` to the table
    ``work/received`` and return that table.  ``run`` tells the rows of this run from
    those of earlier ones."""
    rows = read_stream(spark, source, schema, files_per_batch=1000).withColumn("run", F.lit(uuid.uuid4().hex))
    run_to_end(rows, f"{work}/received", f"{work}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{work}/received")


def latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest version of every key in an append-only sink."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.desc("version"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
