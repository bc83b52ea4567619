"""Which rows of the log and its feeds belong to which user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.validate import user_register


def owned_rows(name: str, table: DataFrame, logins: DataFrame, habits: DataFrame) -> DataFrame:
    """``table`` with ``owner`` in front: the user whom a row belongs to.

    Logins belong to the user registered under their exact name, all other rows to their
    ``user_id``.  A mark of somebody else's habit belongs to both.  Rows of nobody are left
    out, and repeated rows stay repeated."""
    if name == "user_logins":
        names = user_register(logins).select("user_name", F.col("user_id").alias("owner"))
        return table.join(names, "user_name").select("owner", *table.columns)
    own = table.select(F.col("user_id").alias("owner"), *table.columns).where("owner is not null")
    if name != "habit_records":
        return own
    owners = habits.select("habit_id", F.col("user_id").alias("owner")).where("owner is not null").distinct()
    others = table.join(owners, "habit_id").where(~F.col("owner").eqNullSafe(F.col("user_id")))
    return own.unionByName(others.select("owner", *table.columns))
