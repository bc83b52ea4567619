"""Jobs that keep the log and its derived tables current.

* ``log_snapshot_refresh`` applies the four feeds in dependency order and commits each
  feed's snapshots as it finishes, so a restart resumes after the last committed feed.
* ``user_erasure`` rewrites every table a user appears in and switches to the new
  versions in one step.
* ``daily_facts_incremental`` recomputes only user-days changed since the last run.
* ``late_change_recompute`` recomputes only the weekly rows whose weeks changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import week_start
from daytally.operators import changes as C
from daytally.operators import facts as R
from daytally.operators.common import DateLike, in_period
from daytally.operators.validate import user_register
from daytally.plans import feeds
from daytally.plans.log import Log
from daytally.session import scratch_path, stage
from daytally.sources import snapshots as SN
from daytally.sources.tables import TABLE_COLUMNS

FEEDS = ["habit_changes", "mark_changes", "block_changes", "day_changes"]


FEED_OUTPUTS = {
    "habit_changes": ["habits", "habit_records"],
    "mark_changes": ["habit_records"],
    "block_changes": ["time_blocks"],
    "day_changes": ["daily_records", "photo_uploads"],
}


class _Overlay(Log):
    """A log whose tables are the outputs of the latest committed feed that wrote them,
    else the input tables.  Outputs of a feed whose report row is not committed are
    never read, so a stop between a feed's writes and its commit replays that feed."""

    def __init__(self, spark: SparkSession, root: str, out: str, finished: list[str]):
        super().__init__(spark, root)
        self.out = out
        self.finished = finished

    def table(self, name: str) -> DataFrame:
        for feed in reversed(self.finished):
            if name in FEED_OUTPUTS[feed]:
                cur = SN.read_current(self.spark, self.out, f"{feed}__{name}")
                cols = [c for c in TABLE_COLUMNS.get(name, cur.columns) if c in cur.columns]
                return cur.select(*cols)
        return super().table(name)


def _feed_stats(applied: C.Applied, feed: str) -> DataFrame:
    r = applied.results
    return r.agg(
        F.lit(feed).alias("feed"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if("accepted").alias("applied"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.max("seq").alias("last_seq"),
    )


def log_snapshot_refresh(spark: SparkSession, root: str, as_of: DateLike = None,
                         out_dir: str | None = None,
                         feeds_to_run: tuple[str, ...] | None = None) -> DataFrame:
    """Apply habit, mark, block and day feeds in that order (marks against the habits
    the habit feed produced) and report per feed what it did.

    Each feed's snapshots and its report row are committed together when the feed is
    complete; a rerun with the same ``out_dir`` skips feeds already committed.
    ``feeds_to_run`` limits a run to a prefix of the feeds; a later run continues."""
    out = out_dir or scratch_path(spark, "refresh")
    done = SN.read_current(spark, out, "refresh_report")
    finished = [] if done is None else [f for f in FEEDS
                                        if f in {r["feed"] for r in done.select("feed").collect()}]
    a = Log(spark, root).as_of(as_of)
    report = done
    for feed in FEEDS:
        if feed in finished:
            continue
        if feeds_to_run is not None and feed not in feeds_to_run:
            break
        log = _Overlay(spark, root, out, finished)
        outputs = {}
        if feed == "habit_changes":
            ap = feeds.habit_apply(log, a)
            outputs = {"habits": ap.snapshot, "habit_records": ap.extra["marks"]}
        elif feed == "mark_changes":
            ap = feeds.mark_apply(log, a)
            outputs = {"habit_records": ap.snapshot}
        elif feed == "block_changes":
            ap = feeds.block_apply(log)
            outputs = {"time_blocks": ap.snapshot}
        else:
            ap = feeds.day_apply(log, a)
            outputs = {"daily_records": ap.snapshot,
                       "photo_uploads": log.table("photo_uploads")
                       .join(ap.extra["deleted_days"], ["user_id", "date"], "left_anti")}
        for name, df in outputs.items():
            SN.publish(df, out, f"{feed}__{name}")
        SN.publish(ap.results.where(~F.col("accepted")).select("seq", "reason"), out,
                   f"{feed}__rejected")
        row = _feed_stats(ap, feed)
        report = row if report is None else report.unionByName(row)
        # Publishing the report is the commit point of this feed.
        SN.publish(report, out, "refresh_report")
        report = SN.read_current(spark, out, "refresh_report")
        finished.append(feed)
    return report.select("feed", "changes", "applied", "rejected", "last_seq")


def user_erasure(spark: SparkSession, root: str, user_ids: list[int] | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Remove the given users with everything they own from every log table and feed,
    and count the rows each table lost.  New versions of all tables are written first; one
    commit then makes their folder the current ``log``, and until then the old one counts.  Without ``user_ids`` the user with the
    smallest id is erased."""
    log = Log(spark, root)
    reg = user_register(log.table("user_logins"))
    if user_ids is None:
        user_ids = [reg.agg(F.min("user_id")).first()[0]]
    ids = spark.createDataFrame([(int(u),) for u in user_ids], "user_id bigint")
    names = reg.join(ids, "user_id", "left_semi").select("user_name")
    owned = log.habits.join(ids, "user_id", "left_semi").select("habit_id")
    out = out_dir or scratch_path(spark, "erasure")
    version = f"{out.rstrip('/')}/v-{uuid.uuid4().hex}"
    counts = []
    for name in TABLE_COLUMNS:
        df = log.table(name)
        if name == "user_logins":
            keep = df.join(names, "user_name", "left_anti")
        elif name == "habit_records":
            keep = df.join(ids, "user_id", "left_anti").join(owned, "habit_id", "left_anti")
        else:
            keep = df.join(ids, "user_id", "left_anti")
        path = f"{version}/{name}"
        keep.write.parquet(path)
        before = df.count()
        after = spark.read.parquet(path).count()
        counts.append((name, before, before - after, after))
    SN.commit(spark, out, "log", version)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, "
                                         "rows_removed bigint, rows_after bigint")


def _day_signatures(habits: DataFrame, marks: DataFrame, blocks: DataFrame, records: DataFrame) -> DataFrame:
    """One number per user-day that changes when any row its facts depend on is added,
    changed or removed.  A user's habits count on all of the user's days."""
    def signed(df: DataFrame, *keys: str) -> DataFrame:
        content = F.xxhash64(*sorted(df.columns)).bitwiseAND(F.lit((1 << 40) - 1))
        return df.groupBy(*keys).agg(F.sum(content).alias("part"), F.count("*").alias("n"))

    days = [signed(df, "user_id", "date").withColumn("part", F.xxhash64("part", "n", F.lit(i)).bitwiseAND(F.lit((1 << 40) - 1)))
            for i, df in enumerate((marks.drop("note"), blocks, records.drop("journal")))]
    by_day = days[0].unionByName(days[1]).unionByName(days[2]).groupBy("user_id", "date").agg(F.sum("part").alias("part"))
    owned = signed(habits.drop("description"), "user_id").select("user_id", F.col("part").alias("habits"))
    return by_day.join(owned, "user_id", "left").select("user_id", "date", F.xxhash64("part", "habits").alias("signature"))


def facts_refresh(spark: SparkSession, habits: DataFrame, marks: DataFrame, blocks: DataFrame,
                  records: DataFrame, store: str) -> DataFrame:
    """One incremental run: recompute the fact rows of user-days whose rows changed since
    the last run, and merge them into the stored fact table.

    What changed is told by stored signatures, so removed rows and late ones count whatever
    their stamps say, and a user-day that no longer qualifies disappears.  Signatures are
    published after the facts: a stop in between only repeats the same days."""
    now = stage(_day_signatures(habits, marks, blocks, records), "day-signatures")
    before, stored = (SN.read_current(spark, store, name) for name in ("day_signatures", "daily_facts"))
    if before is None or stored is None:
        merged = R.daily_facts(habits, marks, blocks, records)
    else:
        old = before.withColumnRenamed("signature", "old")
        touched = stage(now.join(old, ["user_id", "date"], "full_outer").where(~F.col("signature").eqNullSafe(F.col("old")))
                        .select("user_id", "date"), "touched-days")
        only = [df.join(touched, ["user_id", "date"], "left_semi") for df in (marks, blocks, records)]
        merged = stored.join(touched, ["user_id", "date"], "left_anti").unionByName(R.daily_facts(habits, *only))
    SN.publish(merged, store, "daily_facts")
    stamps = [df.agg(F.max(c).alias("high_water")).select(F.lit(name).alias("table_name"), F.col("high_water").cast("string"))
              for name, df, c in (("habit_records", marks, "updated_at"), ("time_blocks", blocks, "created_at"),
                                  ("daily_records", records, "updated_at"))]
    SN.publish(stamps[0].unionByName(stamps[1]).unionByName(stamps[2]), store, "high_water")
    SN.publish(now, store, "day_signatures")
    return SN.read_current(spark, store, "daily_facts")


def daily_facts_incremental(spark: SparkSession, root: str, store: str | None = None,
                            runs: int = 2) -> DataFrame:
    """Keep a stored daily fact table current over successive runs.  Without a store,
    the tables are replayed as they grew: run i sees the rows stamped up to the i-th
    of ``runs`` equal steps of the stamp range (late rows, dated long before their
    stamp, arrive in later runs), and the table after the last run is returned."""
    log = Log(spark, root)
    store = store or scratch_path(spark, "facts")
    h, m, b, r = log.habits, log.marks, log.blocks, log.records
    def micros(c):
        return F.unix_micros(F.col(c).cast("timestamp"))

    spans = [t.agg(F.min(micros(c)).alias("lo"), F.max(micros(c)).alias("hi")).first()
             for t, c in ((m, "updated_at"), (b, "created_at"), (r, "updated_at"))]
    lo = min(x["lo"] for x in spans if x["lo"] is not None)
    hi = max(x["hi"] for x in spans if x["hi"] is not None)
    out = None
    for i in range(1, runs + 1):
        cut = lo + (hi - lo) * i // runs
        upto = F.timestamp_micros(F.lit(cut)).cast("timestamp_ntz")
        out = facts_refresh(spark, h.where(F.col("created_at") <= upto) if i < runs else h,
                            m.where(F.col("updated_at") <= upto) if i < runs else m,
                            b.where(F.col("created_at") <= upto) if i < runs else b,
                            r.where(F.col("updated_at") <= upto) if i < runs else r, store)
    return out.select(*R.FACT_COLUMNS)


def late_change_recompute(spark: SparkSession, root: str, as_of: DateLike = None, start: DateLike = None,
                          end: DateLike = None, out_dir: str | None = None) -> DataFrame:
    """After applying the mark, block and day feeds, recompute only the weekly report
    rows of touched weeks (dates of accepted changes and the old dates of moved
    blocks); a touched week with no fact row left reports 0 days and NULL values.

    Only days from ``start`` to ``end`` count.  The rows are merged into the weekly report
    stored in ``out_dir`` (by default a new folder); where none is stored, the whole report
    is built."""
    log = Log(spark, root)
    a = log.as_of(as_of)
    mk = feeds.mark_apply(log, a)
    bl = feeds.block_apply(log)
    dy = feeds.day_apply(log, a)
    owners = log.habits.select("habit_id", "user_id")
    t_marks = mk.results.where(F.col("accepted")).select("seq").join(
        C.mark_requests(log.habits, log.table("mark_changes"), a).select("seq", "habit_id", "date"),
        "seq").join(owners, "habit_id").select("user_id", "date")
    t_blocks = bl.results.where(F.col("accepted")).select("user_id", "date") \
        .unionByName(bl.results.where(F.col("accepted") & F.col("old_date").isNotNull())
                     .select("user_id", F.col("old_date").alias("date")))
    moved_blocks = bl.results.where(F.col("accepted") & F.col("op").isin("done", "undone", "delete", "edit")) \
        .select("block_id").join(log.blocks.select("block_id", "user_id", "date"), "block_id") \
        .select("user_id", "date")
    t_days = dy.results.where(F.col("accepted")).select("user_id", "date")
    weeks = stage(t_marks.unionByName(t_blocks).unionByName(moved_blocks).unionByName(t_days)
                  .where(F.col("date").isNotNull()).transform(in_period, start, end)
                  .select("user_id", week_start("date").alias("week_start")).distinct(),
                  "touched-weeks")
    days = weeks.select("user_id", "week_start",
                        F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("date")) \
        .select("user_id", "date").hint("merge")  # seven times the rows that the planner sees

    def only(df):
        return in_period(df, start, end).join(days, ["user_id", "date"], "left_semi")

    snapshots = [stage(applied.snapshot, "next-snapshot") for applied in (mk, bl, dy)]
    facts = R.daily_facts(log.habits, *map(only, snapshots))
    wk = R.weekly_report(facts)
    res = weeks.join(wk.hint("merge"), ["user_id", "week_start"], "left").select(
        "user_id", "week_start", F.coalesce(F.col("days_logged"), F.lit(0)).alias("days_logged"),
        *[c for c in wk.columns if c not in ("user_id", "week_start", "days_logged")])
    res = stage(res, "recomputed-weeks")
    out_dir = out_dir or scratch_path(spark, "late-changes")
    stored = SN.read_current(spark, out_dir, "weekly_report")
    if stored is None:
        whole = (in_period(table, start, end) for table in snapshots)
        merged = R.weekly_report(R.daily_facts(log.habits, *whole))
    else:
        merged = stored.join(weeks, ["user_id", "week_start"], "left_anti").unionByName(res.where("days_logged > 0"))
    SN.publish(merged, out_dir, "weekly_report")
    return res


def daily_dataset_export(spark: SparkSession, root: str, target: str | None = None,
                         force: bool = False, fmt: str = "csv") -> DataFrame:
    """Write the log's daily fact table as a headed dataset at full precision, refusing
    an existing target unless forced (a forced write replaces it whole), and return the
    rows read back."""
    from daytally.sources.csv import DAILY_SCHEMA
    log = Log(spark, root)
    target = target or scratch_path(spark, "daily-export")
    if SN.exists(spark, target) and not force:
        raise FileExistsError(f"{target} already exists; pass force=True")
    facts = R.daily_facts(log.habits, log.marks, log.blocks, log.records)
    path = SN.publish(facts, target, "dataset", fmt=fmt)
    reader = spark.read.schema(DAILY_SCHEMA)
    back = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    return back.select(*R.FACT_COLUMNS)
