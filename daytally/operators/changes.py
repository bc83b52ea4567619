"""Applying the change feeds to the log snapshots.

Every apply function returns the next snapshot, one result row per distinct change
(accepted or rejected with a reason) and, where other jobs need it, the keys the feed
touched.  Repeated deliveries share a ``seq`` and count once.  State-free rules are
column expressions evaluated before any replay; only the order-dependent rest is
replayed per key (see ``daytally.operators.replay``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import parse_date_text
from daytally.operators.blocks import CATEGORIES
from daytally.operators.components import connected
from daytally.operators.habits import habit_resolve
from daytally.operators.replay import none_if_nan, replay_groups
from daytally.operators.validate import (DAY_FIELDS, day_patch_columns,
                                         once, validate_daily_records, validate_habit_marks,
                                         validate_habits)
from daytally.session import stage

RESULT_COLUMNS = ["seq", "accepted", "reason"]


@dataclass
class Applied:
    """The outcome of applying one feed."""

    snapshot: DataFrame
    results: DataFrame
    touched: DataFrame | None = None
    extra: dict | None = None


# --- habit marks -------------------------------------------------------------------

def mark_requests(habits: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Every distinct mark request with its resolved habit, date, value and validity."""
    c = once(changes)
    dm = validate_habit_marks(habits, c, as_of).join(
        c.select("seq", "op", "changed_at"), "seq")
    u = c.where(F.col("op") == "undo")
    res = habit_resolve(habits, u.select("user_id", "habit_ref"))
    u = u.join(res, ["user_id", "habit_ref"], "left")
    d = parse_date_text("date")
    reason = F.when(F.col("habit_id").isNull(), "habit not found").when(d.isNull(), "date is invalid")
    undo = u.select("seq", "user_id", "habit_id", d.alias("date"),
                    F.lit(None).cast("boolean").alias("completed"),
                    F.lit(None).cast("string").alias("note"),
                    reason.isNull().alias("valid"), reason.alias("reason"), "op", "changed_at")
    return dm.unionByName(undo)


def apply_mark_changes(habits: DataFrame, marks: DataFrame, changes: DataFrame,
                       as_of) -> Applied:
    """Done, missed and undo requests over the marks snapshot.

    Acceptance does not depend on state, so the final mark of each touched
    (habit_id, date) is an aggregate over its accepted requests in seq order: the last
    request decides presence and completion; the note is the last non-NULL note after
    the latest undo, else the stored note when no undo intervened."""
    req = mark_requests(habits, changes, as_of)
    ok = req.where(F.col("valid"))
    is_undo = F.col("op") == "undo"
    per_key = ok.groupBy("habit_id", "date").agg(
        F.max_by(F.struct("op", "completed", "changed_at"), "seq").alias("_last"),
        F.max(F.when(is_undo, F.col("seq"))).alias("_undo_seq"),
        F.collect_list(F.when(~is_undo & F.col("note").isNotNull(),
                              F.struct("seq", "note"))).alias("_notes"),
    )
    after_undo = F.filter("_notes", lambda x: x["seq"] > F.coalesce(F.col("_undo_seq"), F.lit(-1)))
    last_note = F.element_at(F.array_sort(after_undo), -1)["note"]
    stored = marks.select("habit_id", "date", F.col("note").alias("_stored_note"))
    t = per_key.join(stored, ["habit_id", "date"], "left")
    present = F.col("_last.op") != "undo"
    note = F.when(F.size(after_undo) > 0, last_note) \
        .when(F.col("_undo_seq").isNull(), F.col("_stored_note"))
    touched = t.select(
        "habit_id", "date", present.alias("present"),
        F.when(present, F.col("_last.completed")).alias("completed"),
        F.when(present, note).alias("note"),
        F.col("_last.changed_at").alias("updated_at"),
    )
    owners = habits.select("habit_id", "user_id")
    kept = marks.join(touched.select("habit_id", "date"), ["habit_id", "date"], "left_anti") \
        .select("habit_id", "user_id", "date", "completed", "note", "updated_at")
    new = touched.where(F.col("present")).join(owners, "habit_id").select(
        "habit_id", "user_id", "date", "completed", "note", "updated_at")
    results = req.select("seq", "op", "user_id", F.col("valid").alias("accepted"), "reason")
    return Applied(kept.unionByName(new), results, touched)


# --- daily records ------------------------------------------------------------------

_DAY_VALUE_TYPES = {"sleep_hours": "double", "energy_level": "int", "mood_score": "int",
                    "exercise_minutes": "double", "interruptions": "int",
                    "productivity_score": "double", "journal": "string"}


def day_requests(changes: DataFrame, as_of) -> DataFrame:
    """Distinct day changes with parsed values, given (``g_``) and cleared (``c_``) flags and
    state-free validity."""
    _, _, given, cleared = day_patch_columns()
    patches = validate_daily_records(
        changes, as_of, F.col("op"), F.col("changed_at"),
        *[F.array_contains(given, f).alias(f"g_{f}") for f in DAY_FIELDS],
        *[F.array_contains(cleared, f).alias(f"c_{f}") for f in DAY_FIELDS])
    d = parse_date_text("date")
    problem = F.when(F.col("op") != "delete", "unknown operation") \
        .when(d.isNull(), "date is invalid").when(d > F.lit(as_of), "date is in the future")
    others = once(changes).where(F.col("op") != "record").select(
        "seq", "op", "user_id", "changed_at", F.when(F.col("op") == "delete", d).alias("date"),
        *[F.lit(None).alias(f) for f in DAY_FIELDS],
        *[F.lit(False).alias(f"{flag}_{f}") for flag in "gc" for f in DAY_FIELDS],
        problem.isNull().alias("valid"), problem.alias("reason"))
    return patches.unionByName(others).withColumns(
        {f: F.col(f).cast(_DAY_VALUE_TYPES[f]) for f in DAY_FIELDS})


def apply_day_changes(records: DataFrame, changes: DataFrame, as_of) -> Applied:
    """Record and delete requests over the daily records snapshot, in seq order per
    (user_id, date).  Only touched user-days are worked on; all others pass through.

    A stored record counts as a first change that sets every field.  A day has a record
    while a value was set after its last deletion.  So a deletion needs such a value before
    it, a patch needs one before it or among its own, and a field's final value is that of
    the last change to name it, if this came after the last deletion."""
    key = ["user_id", "date"]
    req = stage(day_requests(changes, as_of), "day-requests")
    ok = req.where(F.col("valid"))
    keys = ok.select(*key).distinct()
    values = [F.when(F.col(f"g_{f}") & ~F.col(f"c_{f}"), F.col(f)).alias(f) for f in DAY_FIELDS]
    names = [(F.col(f"g_{f}") | F.col(f"c_{f}")).alias(f"n_{f}") for f in DAY_FIELDS]
    moves = ok.select(*key, "seq", "op", "changed_at", *values, *names) \
        .withColumn("sets", reduce(or_, [F.col(f).isNotNull() for f in DAY_FIELDS]))
    state = records.join(keys, key, "left_semi").select(
        *key, F.lit(None).cast("long").alias("seq"), F.lit("stored").alias("op"),
        F.col("updated_at").alias("changed_at"), *[F.col(f).cast(_DAY_VALUE_TYPES[f]) for f in DAY_FIELDS],
        *[F.lit(True).alias(f"n_{f}") for f in DAY_FIELDS], F.lit(True).alias("sets"))

    in_order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("seq"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    set_at, deleted_at = F.when(F.col("sets"), F.col("nth")), F.when(F.col("op") == "delete", F.col("nth"))

    def alive(last_set, last_deleted):
        return F.coalesce(last_set > F.coalesce(last_deleted, F.lit(0)), F.lit(False))

    replayed = stage(
        state.unionByName(moves).withColumn("nth", F.row_number().over(in_order))
        .withColumn("existed", alive(F.max(set_at).over(earlier), F.max(deleted_at).over(earlier)))
        .withColumn("accepted", F.col("sets") | F.col("existed")), "replayed-days")
    last = replayed.groupBy(*key).agg(
        F.max(set_at).alias("_set"), F.coalesce(F.max(deleted_at), F.lit(0)).alias("_deleted"),
        F.max_by("changed_at", F.when(F.col("accepted"), F.col("nth"))).alias("updated_at"),
        F.bool_or(F.col("accepted") & (F.col("op") == "delete")).alias("_removed"),
        *[F.max_by(F.struct("nth", f), F.when(F.col(f"n_{f}"), F.col("nth"))).alias(f"_{f}") for f in DAY_FIELDS])
    present = alive(F.col("_set"), F.col("_deleted"))
    final = last.select(
        *key, present.alias("present"), "updated_at", "_removed",
        *[F.when(present & (F.col(f"_{f}.nth") > F.col("_deleted")), F.col(f"_{f}.{f}")).alias(f) for f in DAY_FIELDS])

    cols = ["user_id", "date", "sleep_hours", "energy_level", "mood_score", "exercise_minutes",
            "interruptions", "journal", "productivity_score", "updated_at"]
    kept = records.join(keys, key, "left_anti").select(*cols)
    snap = kept.unionByName(final.where(F.col("present")).select(*cols))
    refused = F.when(F.col("op") == "delete", "no record to delete").otherwise("would create a record with no value")
    results = req.where(~F.col("valid")).select(
        "seq", F.lit(False).alias("accepted"), "reason", "op", *key).unionByName(
        replayed.where(F.col("seq").isNotNull()).select(
            "seq", "accepted", F.when(~F.col("accepted"), refused).alias("reason"), "op", *key))
    deleted = final.where(~F.col("present") & F.col("_removed")).select(*key)
    return Applied(snap, results, final.drop("_removed"), {"deleted_days": deleted})


def with_created_at(rows: DataFrame, stored: DataFrame, added: DataFrame, key: str) -> DataFrame:
    """Rows with ``created_at``: that of the last accepted add, else as stored."""
    latest = added.groupBy(key).agg(F.max_by("changed_at", "seq").alias("_added_at"))
    return rows.join(stored.select(key, "created_at"), key, "left").join(latest, key, "left") \
        .withColumn("created_at", F.coalesce("_added_at", "created_at")).drop("_added_at")


# --- habits -----------------------------------------------------------------------

_ASCII_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _resolve(state: dict, ref) -> int | None:
    if ref is None:
        return None
    r = ref.strip()
    if r and r.isascii() and r.isdigit() and int(r) in state:
        return int(r)
    folded = r.translate(_ASCII_FOLD)
    hits = [hid for hid, h in state.items() if h["name"].translate(_ASCII_FOLD) == folded]
    return min(hits) if hits else None


_HABIT_OUT = ["kind", "user_id", "habit_id", "name", "description", "schedule", "start_date",
              "archived", "seq", "accepted", "reason"]
_HABIT_SCHEMA = ("kind string, user_id bigint, habit_id bigint, name string, description string, "
                 "schedule string, start_date date, archived boolean, seq bigint, "
                 "accepted boolean, reason string")


def _habit_fold(rows: list[dict]):
    """Replay of users who share habit ids; nearly always a single one."""
    users: dict[int, dict[int, dict]] = {}
    deleted: dict[int, tuple[int, int]] = {}

    def result(r, ok, reason=None):
        return ("result", r["user_id"], None, None, None, None, None, None, r["seq"], ok, reason)

    for r in rows:
        state = users.setdefault(r["user_id"], {})
        if r["kind"] == 0:
            state[int(r["habit_id"])] = {k: none_if_nan(r[k]) for k in
                                         ("name", "description", "schedule", "start_date",
                                          "archived")}
            continue
        op = r["op"]
        if op == "add":
            hid = none_if_nan(r["new_habit_id"])
            if not r["valid"]:
                yield result(r, False, r["reason"])
            elif hid is None or any(int(hid) in habits for habits in users.values()):
                yield result(r, False, "habit id missing or already used")
            elif any(h["name"] == r["v_name"] for h in state.values()):
                yield result(r, False, "a habit with that name exists")
            else:
                state[int(hid)] = {"name": r["v_name"], "description": none_if_nan(r["v_description"]),
                                   "schedule": r["v_schedule"], "start_date": r["v_start_date"],
                                   "archived": False}
                yield result(r, True)
            continue
        hid = _resolve(state, none_if_nan(r["habit_ref"]))
        if hid is None:
            yield result(r, False, "habit not found")
            continue
        if op == "edit":
            if not r["valid"]:
                yield result(r, False, r["reason"])
                continue
            given = [f for f in ("name", "description", "schedule", "start_date") if r[f"g_{f}"]]
            if not given:
                yield result(r, False, "the edit changes nothing")
                continue
            if r["g_name"] and any(h["name"] == r["v_name"] for k, h in state.items() if k != hid):
                yield result(r, False, "another habit has that name")
                continue
            for f in given:
                state[hid][f] = none_if_nan(r[f"v_{f}"])
            yield result(r, True)
        elif op in ("archive", "unarchive"):
            state[hid]["archived"] = op == "archive"
            yield result(r, True)
        elif op == "delete":
            del state[hid]
            deleted[hid] = r["user_id"], r["seq"]
            yield result(r, True)
        else:
            yield result(r, False, "unknown operation")
    for uid, state in users.items():
        for hid, h in state.items():
            yield ("habit", uid, hid, h["name"], h["description"], h["schedule"], h["start_date"],
                   bool(h["archived"]), None, None, None)
    for hid, (uid, seq) in deleted.items():
        yield ("deleted", uid, hid, None, None, None, None, None, seq, None, None)


def habit_requests(changes: DataFrame, as_of) -> DataFrame:
    """Distinct habit changes with normalised values, given flags and state-free validity."""
    c = once(changes)
    v = validate_habits(c, as_of).select(
        "seq", F.col("name").alias("v_name"), F.col("description").alias("v_description"),
        F.col("schedule").alias("v_schedule"), F.col("start_date").alias("v_start_date"),
        "valid", "reason")
    return c.join(v, "seq", "left").select(
        "seq", "op", "user_id", "new_habit_id", "habit_ref", "changed_at",
        "v_name", "v_description", "v_schedule", "v_start_date",
        F.coalesce(F.col("valid"), F.lit(True)).alias("valid"), "reason",
        F.col("name").isNotNull().alias("g_name"),
        F.col("description").isNotNull().alias("g_description"),
        F.col("schedule").isNotNull().alias("g_schedule"),
        F.col("start_date").isNotNull().alias("g_start_date"),
    )


def users_by_shared_id(requests: DataFrame, habits: DataFrame) -> DataFrame:
    """``user_id, lane`` of all users to replay.  Whether a user can add a habit id may depend
    on what others did with it, so users who add or own the same new id share a lane."""
    added = requests.where((F.col("op") == "add") & F.col("valid")).select("new_habit_id", "user_id")
    owned = habits.join(added.select("new_habit_id").distinct(), F.col("habit_id") == F.col("new_habit_id")) \
        .select("new_habit_id", "user_id")
    claims = added.union(owned).where("new_habit_id is not null").distinct()
    first = claims.groupBy("new_habit_id").agg(F.min("user_id").alias("a"))
    links = claims.join(first, "new_habit_id").where("user_id != a").select("a", F.col("user_id").alias("b"))
    roots = connected(links).toDF("user_id", "root")
    users = requests.select("user_id").union(roots.select("user_id")).distinct()
    return users.join(roots, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("lane"))


def apply_habit_changes(habits: DataFrame, marks: DataFrame, changes: DataFrame,
                        as_of) -> Applied:
    """Habit adds, edits, archive flags and deletions in seq order per user; marks of
    deleted habits leave the marks snapshot.  Only users with changes are replayed, each alone
    unless others use the same new habit id."""
    req = stage(habit_requests(changes, as_of), "habit-requests")
    users = stage(users_by_shared_id(req, habits), "habit-users")
    state = habits.join(users, "user_id").select(
        "lane", "user_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("op"), "habit_id",
        F.lit(None).cast("long").alias("new_habit_id"), F.lit(None).cast("string").alias("habit_ref"),
        "name", "description", "schedule", "start_date", "archived",
        F.lit(None).cast("string").alias("v_name"), F.lit(None).cast("string").alias("v_description"),
        F.lit(None).cast("string").alias("v_schedule"), F.lit(None).cast("date").alias("v_start_date"),
        F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"),
        *[F.lit(False).alias(f"g_{f}") for f in ("name", "description", "schedule", "start_date")])
    ch = req.join(users, "user_id").select(
        "lane", "user_id", F.lit(1).alias("kind"), "seq", "op", F.lit(None).cast("long").alias("habit_id"),
        "new_habit_id", "habit_ref",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("schedule"), F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("boolean").alias("archived"),
        "v_name", "v_description", "v_schedule", "v_start_date", "valid", "reason",
        "g_name", "g_description", "g_schedule", "g_start_date")
    out = replay_groups(state.unionByName(ch), ["lane"], ["kind", "seq"], _habit_fold,
                        _HABIT_SCHEMA, _HABIT_OUT)
    out = stage(out, "replayed-habits")
    cols = ["habit_id", "user_id", "name", "description", "schedule", "start_date", "archived"]
    kept = habits.join(users, "user_id", "left_anti").select(*cols, "created_at")
    accepted = out.where((F.col("kind") == "result") & F.col("accepted")).select("seq")
    added = req.where(F.col("op") == "add").join(accepted, "seq").select(
        F.col("new_habit_id").alias("habit_id"), "seq", "changed_at")
    replayed = with_created_at(out.where(F.col("kind") == "habit").select(*cols), habits, added, "habit_id")
    snap = kept.unionByName(replayed.select(*cols, "created_at"))
    deleted = out.where(F.col("kind") == "deleted").join(req.select("seq", F.col("changed_at").alias("deleted_at")), "seq") \
        .select("habit_id", "user_id", "deleted_at")
    next_marks = marks.join(deleted.select("habit_id"), "habit_id", "left_anti")
    results = out.where(F.col("kind") == "result").select("seq", "accepted", "reason") \
        .join(req.select("seq", "op", "user_id"), "seq")
    return Applied(snap, results, deleted, {"marks": next_marks})


# --- time blocks ------------------------------------------------------------------

_BLOCK_FIELDS = ["date", "start_min", "end_min", "task_name", "category", "priority"]
_BLOCK_OUT = ["kind", "user_id", "block_id", "date", "start_min", "end_min", "task_name",
              "category", "priority", "completed", "seq", "accepted", "reason",
              "overlap_block_id", "old_date"]
_BLOCK_SCHEMA = ("kind string, user_id bigint, block_id bigint, date date, start_min int, "
                 "end_min int, task_name string, category string, priority int, "
                 "completed boolean, seq bigint, accepted boolean, reason string, "
                 "overlap_block_id bigint, old_date date")


def _field_problem(f: str, v) -> str | None:
    if v is None:
        return f"{f} is invalid"
    if f == "task_name" and not 1 <= len(v) <= 120:
        return "task name must be 1-120 characters"
    if f == "category" and v not in CATEGORIES:
        return "unknown category"
    if f == "priority" and (v != int(v) or not 1 <= v <= 3):
        return "priority must be 1, 2 or 3"
    return None


def _block_fold(rows: list[dict]):
    blocks: dict[int, dict] = {}
    by_day: dict = {}

    def overlapping(b, skip=None):
        best = None
        for bid in by_day.get((b["user_id"], b["date"]), ()):
            if bid == skip:
                continue
            other = blocks[bid]
            if b["start_min"] < other["end_min"] and other["start_min"] < b["end_min"]:
                if best is None or (other["start_min"], bid) < (blocks[best]["start_min"], best):
                    best = bid
        return best

    def result(r, ok, reason=None, ov=None, old=None):
        return ("result", r["user_id"], r["block_id"], None, None, None, None, None, None, None,
                r["seq"], ok, reason, ov, old)

    def place(bid, b):
        blocks[bid] = b
        by_day.setdefault((b["user_id"], b["date"]), set()).add(bid)

    def unplace(bid):
        b = blocks.pop(bid)
        by_day[b["user_id"], b["date"]].discard(bid)
        return b

    for r in rows:
        bid = int(r["block_id"])
        if r["kind"] == 0:
            place(bid, {"user_id": r["user_id"], "date": r["date"], "start_min": int(r["start_min"]),
                        "end_min": int(r["end_min"]), "task_name": r["task_name"],
                        "category": r["category"], "priority": int(r["priority"]),
                        "completed": bool(r["completed"])})
            continue
        op = r["op"]
        if op == "add":
            if bid in blocks:
                yield result(r, False, "block id already exists")
                continue
            if not r["valid"]:
                yield result(r, False, r["reason"])
                continue
            ov = overlapping(r)
            if ov is not None:
                yield result(r, False, f"overlaps block {ov}", ov)
                continue
            place(bid, {"user_id": r["user_id"], "date": r["date"],
                        "start_min": int(r["start_min"]), "end_min": int(r["end_min"]),
                        "task_name": r["task_name"], "category": r["category"],
                        "priority": int(r["priority"]), "completed": False})
            yield result(r, True)
            continue
        if bid not in blocks:
            yield result(r, False, "unknown block")
            continue
        if op in ("done", "undone"):
            blocks[bid]["completed"] = op == "done"
            yield result(r, True)
        elif op == "delete":
            unplace(bid)
            yield result(r, True)
        elif op == "edit":
            cur = blocks[bid]
            merged = dict(cur)
            problem = None
            for f in _BLOCK_FIELDS:
                if r[f"g_{f}"]:
                    v = none_if_nan(r[f])
                    problem = problem or _field_problem(f, v)
                    merged[f] = v
            if problem is None and merged["end_min"] <= merged["start_min"]:
                problem = "end time must be after start time"
            if problem is not None:
                yield result(r, False, problem)
                continue
            ov = overlapping(merged, skip=bid)
            if ov is not None:
                yield result(r, False, f"overlaps block {ov}", ov)
                continue
            old = cur["date"] if merged["date"] != cur["date"] else None
            unplace(bid)
            merged["priority"] = int(merged["priority"])
            merged["start_min"], merged["end_min"] = int(merged["start_min"]), int(merged["end_min"])
            place(bid, merged)
            yield result(r, True, None, None, old)
        else:
            yield result(r, False, "unknown operation")
    for bid, b in blocks.items():
        yield ("block", b["user_id"], bid, b["date"], b["start_min"], b["end_min"], b["task_name"],
               b["category"], b["priority"], b["completed"], None, None, None, None, None)


def block_requests(changes: DataFrame) -> DataFrame:
    """Distinct block changes with parsed fields, given flags and state-free validity
    of adds (adds use defaults for a missing category or priority)."""
    from daytally.operators.validate import parsed_blocks, validate_blocks
    c = once(changes)
    v = validate_blocks(c).select("seq", F.col("category").alias("_cat"),
                                  F.col("priority").alias("_pri"), "valid", "reason")
    j = parsed_blocks(c).join(v, "seq", "left")
    add = F.col("op") == "add"
    return j.select(
        "seq", "op", "block_id", "user_id", "changed_at",
        F.col("p_date").alias("date"), F.col("p_start_min").alias("start_min"),
        F.col("p_end_min").alias("end_min"),
        F.when(F.col("g_task_name"), F.col("p_task_name")).alias("task_name"),
        F.when(add, F.col("_cat")).otherwise(F.col("p_category")).alias("category"),
        F.when(add, F.col("_pri").cast("double")).otherwise(F.col("p_priority")).alias("priority"),
        F.when(add, F.col("valid")).otherwise(F.lit(True)).alias("valid"), "reason",
        *[F.col(f"g_{src}").alias(f"g_{f}") for f, src in
          zip(_BLOCK_FIELDS, ["date", "start_time", "end_time", "task_name", "category", "priority"])],
    )


def apply_block_changes(blocks: DataFrame, changes: DataFrame) -> Applied:
    """Block adds, edits, completion toggles and deletions in seq order, with overlap
    checks against the blocks current at each change.

    The replay key is a lane: the days of one user that changes of the feed connect.  A block
    that may move connects its days, and a new id that several users add connects theirs; all
    other days, of busy accounts too, are lanes of their own.  Only touched days are replayed."""
    req = stage(block_requests(changes), "block-requests")
    placed = blocks.join(req.select("block_id").distinct(), "block_id", "left_semi").select("block_id", "user_id", "date") \
        .unionByName(req.where((F.col("op") == "add") & F.col("valid")).select("block_id", "user_id", "date"))
    moved = req.where((F.col("op") == "edit") & F.col("date").isNotNull()).select("block_id", "date") \
        .join(placed.select("block_id", "user_id"), "block_id").select("block_id", "user_id", "date")
    days = stage(placed.unionByName(moved).select("block_id", F.struct("user_id", "date").alias("day")).distinct(), "block-days")
    home = days.groupBy("block_id").agg(F.min("day").alias("home"))
    roots = connected(days.join(home, "block_id").where("day != home").select(F.col("home").alias("a"), F.col("day").alias("b")))

    def with_lane(rows: DataFrame, day: str) -> DataFrame:
        root = F.coalesce("root", day)
        return rows.join(roots.withColumnRenamed("node", day), day, "left") \
            .withColumns({"lane_user": root["user_id"], "lane_day": F.unix_date(root["date"])}).drop("root")

    routed = req.join(with_lane(home, "home").drop("home"), "block_id", "left")
    unroutable = routed.where(F.col("lane_user").isNull())
    inlane = routed.where(F.col("lane_user").isNotNull())
    touched = with_lane(days.select("day").distinct(), "day").select("day.*", "lane_user", "lane_day")
    state = blocks.join(touched, ["user_id", "date"]).select(
        "lane_user", "lane_day", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("op"), "block_id", "user_id", "date", "start_min",
        "end_min", "task_name", "category", F.col("priority").cast("double").alias("priority"),
        "completed", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"),
        *[F.lit(False).alias(f"g_{f}") for f in _BLOCK_FIELDS])
    ch = inlane.select(
        "lane_user", "lane_day", F.lit(1).alias("kind"), "seq", "op", "block_id", "user_id",
        "date", "start_min", "end_min", "task_name", "category", "priority",
        F.lit(None).cast("boolean").alias("completed"), "valid", "reason",
        *[f"g_{f}" for f in _BLOCK_FIELDS])
    out = replay_groups(state.unionByName(ch), ["lane_user", "lane_day"], ["kind", "seq"],
                        _block_fold, _BLOCK_SCHEMA, _BLOCK_OUT)
    out = stage(out, "replayed-blocks")
    cols = ["block_id", "user_id", "date", "start_min", "end_min", "task_name", "category",
            "priority", "completed"]
    touched_ids = state.select("block_id")
    kept = blocks.join(touched_ids, "block_id", "left_anti").select(*cols, "created_at")
    accepted = out.where((F.col("kind") == "result") & F.col("accepted")).select("seq")
    added = req.where(F.col("op") == "add").join(accepted, "seq").select("block_id", "seq", "changed_at")
    replayed = with_created_at(out.where(F.col("kind") == "block").select(*cols), blocks, added, "block_id")
    snap = kept.unionByName(replayed.select(*cols, "created_at"))
    res = out.where(F.col("kind") == "result").select(
        "seq", "accepted", "reason", "overlap_block_id", "old_date")
    rejected = unroutable.select("seq", F.lit(False).alias("accepted"),
                                 F.coalesce(F.when(~F.col("valid"), F.col("reason")),
                                            F.lit("unknown block")).alias("reason"),
                                 F.lit(None).cast("long").alias("overlap_block_id"),
                                 F.lit(None).cast("date").alias("old_date"))
    results = res.unionByName(rejected).join(req.select("seq", "op", "block_id", "user_id", "date"),
                                             "seq")
    return Applied(snap, results, None)
