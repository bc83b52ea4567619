"""Exact medians of groups of any size, without gathering a group's values in one task."""

from __future__ import annotations

from math import ceil, inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values around a median that are sorted at last; larger groups are narrowed down to so many.
AT_ONCE = 1_000_000
#: Approximate quantiles that a bracket is divided by, in each round.
PARTS = 500


def exact_medians(values: DataFrame, keys: list[str], at_once: int = AT_ONCE) -> DataFrame:
    """``keys`` and ``median`` of the non-NULL doubles in column ``value``.

    Approximate quantiles bracket the middle of each group, the values below the bracket are
    counted exactly, and only those inside are looked at again, until few are left.  Equal
    values are counted, not repeated.  An even number of values gives the mean of the middle
    two.  The groups themselves must be few: their brackets pass through the driver."""
    values = values.where(F.col("value").isNotNull()).select(*keys, "value")
    spark = values.sparkSession
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in values.schema if f.name in keys)
    # By key: number of values, how many lie below the bracket and inside it, and its ends.
    brackets = {tuple(r[k] for k in keys): (r["n"], 0, r["n"], -inf, inf)
                for r in values.groupBy(*keys).agg(F.count("*").alias("n")).collect()}

    def inside(found: dict) -> DataFrame:
        ends = spark.createDataFrame([(*key, *b) for key, b in found.items()],
                                     f"{schema}, n long, below long, within long, low double, high double")
        return values.join(F.broadcast(ends), keys).where(F.col("value").between(F.col("low"), F.col("high")))

    while wide := {key: b for key, b in brackets.items() if b[2] > at_once}:
        shares = [i / PARTS for i in range(PARTS + 1)]
        cuts = inside(wide).groupBy(*keys).agg(F.percentile_approx("value", shares, 10_000).alias("cuts")).collect()
        closer = []
        for row in cuts:
            key = tuple(row[k] for k in keys)
            n, below, within, low, high = wide[key]
            first = ((n + 1) // 2 - below) * PARTS // within - 1
            last = ceil((n // 2 + 1 - below) * PARTS / within) + 1
            closer.append((*key, row["cuts"][first] if first > 0 else low, row["cuts"][last] if last < PARTS else high))
        ends = spark.createDataFrame(closer, f"{schema}, from double, to double")
        counts = inside(wide).join(F.broadcast(ends), keys).groupBy(*keys, "from", "to").agg(
            F.count_if(F.col("value") < F.col("from")).alias("lower"),
            F.count_if(F.col("value").between(F.col("from"), F.col("to"))).alias("kept")).collect()
        narrowed = False
        for row in counts:
            key = tuple(row[k] for k in keys)
            n, below, within, *_ = wide[key]
            below += row["lower"]
            if below < (n + 1) // 2 and n // 2 + 1 <= below + row["kept"] and row["kept"] < within:
                brackets[key], narrowed = (n, below, row["kept"], row["from"], row["to"]), True
        if not narrowed:  # what is left are many copies of few values
            break

    order = Window.partitionBy(*keys).orderBy("value")
    ranked = inside(brackets).groupBy(*keys, "n", "below", "value").agg(F.count("*").alias("copies")) \
        .withColumn("upto", F.col("below") + F.sum("copies").over(order))
    lower = F.min(F.when(F.col("upto") >= F.floor((F.col("n") + 1) / 2), F.col("value")))
    upper = F.min(F.when(F.col("upto") >= F.floor(F.col("n") / 2) + 1, F.col("value")))
    return ranked.groupBy(*keys).agg((0.5 * lower + 0.5 * upper).alias("median"))
