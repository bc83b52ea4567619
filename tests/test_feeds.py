"""The change feeds against a plain sequential replay written from their rules.

The replay walks every feed row by row in seq order over Python dicts; the Spark jobs
must end in the same snapshot and accept and reject the same changes."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from daytally.operators import changes as C
from daytally.plans.log import Log

SETS = ["sf0.01", "odd"]
DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
TIME_RE = re.compile(r"^([0-9]{1,2}):([0-9]{1,2})$")
NUM_RE = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
CATS = {"study", "deep_work", "work", "exercise", "admin", "personal", "other"}
FIELDS = ["sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions",
          "productivity_score", "journal"]
RANGES = {"sleep_hours": (0, 24, False), "energy_level": (1, 10, True), "mood_score": (1, 10, True),
          "exercise_minutes": (0, 1440, False), "interruptions": (0, 500, True),
          "productivity_score": (0, 100, False)}


def nn(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def pdate(s):
    s = nn(s)
    if s is None:
        return None
    m = DATE_RE.match(s.strip())
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def ptime(s):
    s = nn(s)
    if s is None:
        return None
    m = TIME_RE.match(s.strip())
    if not m or not (0 <= int(m[1]) <= 23 and 0 <= int(m[2]) <= 59):
        return None
    return int(m[1]) * 60 + int(m[2])


def pnum(s):
    s = nn(s)
    if s is None or not NUM_RE.match(s.strip()):
        return None
    return float(s.strip())


def fold(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def resolve(habits, uid, ref):
    r = ref.strip()
    mine = {hid: h for hid, h in habits.items() if h["user_id"] == uid}
    if r and r.isascii() and r.isdigit() and int(r) in mine:
        return int(r)
    hits = [hid for hid, h in mine.items() if fold(h["name"]) == fold(r)]
    return min(hits) if hits else None


def feed(pdf):
    return pdf.drop_duplicates("seq").sort_values("seq").to_dict("records")


@pytest.fixture(scope="module", params=SETS)
def log(request, spark, data_dir):
    lg = Log(spark, os.path.join(data_dir, request.param))
    return lg, lg.as_of()


def test_mark_feed(log):
    lg, as_of = log
    habits = {r["habit_id"]: r for r in lg.habits.toPandas().to_dict("records")}
    state = {(r["habit_id"], r["date"]): (r["completed"], nn(r["note"]))
             for r in lg.marks.toPandas().to_dict("records")}
    accepted = {}
    for c in feed(lg.table("mark_changes").toPandas()):
        hid = resolve(habits, c["user_id"], c["habit_ref"])
        d = pdate(c["date"])
        ok = hid is not None and d is not None
        if c["op"] in ("done", "missed"):
            note = nn(c["note"])
            note = note.strip() if note is not None else None
            ok = ok and d <= as_of and d >= habits[hid]["start_date"] and (note is None or len(note) <= 500)
            if ok:
                old = state.get((hid, d))
                keep = old[1] if old else None
                state[(hid, d)] = (c["op"] == "done", note if note else keep)
        elif ok:
            state.pop((hid, d), None)
        accepted[c["seq"]] = ok
    a = C.apply_mark_changes(lg.habits, lg.marks, lg.table("mark_changes"), as_of)
    got = {(r.habit_id, r.date): (r.completed, r.note) for r in a.snapshot.collect()}
    assert got == state
    assert {r.seq: r.accepted for r in a.results.collect()} == accepted


def test_day_feed(log):
    lg, as_of = log
    state = {}
    for r in lg.records.toPandas().to_dict("records"):
        state[(r["user_id"], r["date"])] = {f: nn(r[f]) for f in FIELDS}
    accepted = {}
    for c in feed(lg.table("day_changes").toPandas()):
        d = pdate(c["date"])
        ok = d is not None and d <= as_of
        key = (c["user_id"], d)
        if c["op"] == "delete":
            ok = ok and key in state
            if ok:
                del state[key]
            accepted[c["seq"]] = ok
            continue
        clear = list(c["clear"]) if nn(c["clear"]) is not None else []
        given, cleared = {}, set(clear)
        for f in FIELDS:
            v = nn(c[f])
            if v is None:
                continue
            if f == "journal":
                t = v.strip()
                if not t:
                    cleared.add(f)
                elif len(t) > 20000:
                    ok = False
                else:
                    given[f] = t
                continue
            x = pnum(v)
            lo, hi, whole = RANGES[f]
            if x is None or not lo <= x <= hi or (whole and x != int(x)):
                ok = False
            else:
                given[f] = int(x) if whole else x
        ok = ok and all(n in FIELDS for n in clear) and not (set(given) & set(clear))
        ok = ok and bool(given or cleared)
        if ok:
            cur = state.get(key)
            new = {f: (None if f in cleared else given.get(f, cur[f] if cur else None)) for f in FIELDS}
            if cur is None and all(v is None for v in new.values()):
                ok = False
            else:
                state[key] = new
        accepted[c["seq"]] = ok
    a = C.apply_day_changes(lg.records, lg.table("day_changes"), as_of)
    got = {(r.user_id, r.date): {f: getattr(r, f) for f in FIELDS} for r in a.snapshot.collect()}
    assert got == state
    assert {r.seq: r.accepted for r in a.results.collect()} == accepted


def test_habit_feed(log):
    lg, as_of = log
    habits = {r["habit_id"]: {k: nn(r[k]) for k in ("user_id", "name", "description", "schedule",
                                                    "start_date", "archived")}
              for r in lg.habits.toPandas().to_dict("records")}
    accepted = {}
    for c in feed(lg.table("habit_changes").toPandas()):
        uid, op = c["user_id"], c["op"]
        ok = True
        fields = {}
        if op in ("add", "edit"):
            name = nn(c["name"])
            if name is not None or op == "add":
                name = (name or "").strip()
                ok = ok and 1 <= len(name) <= 80
                fields["name"] = name
            desc = nn(c["description"])
            if desc is not None:
                desc = desc.strip()
                ok = ok and len(desc) <= 500
                fields["description"] = desc or None
            sched = nn(c["schedule"])
            if sched is not None:
                sched = sched.strip().lower().replace("-", "_").replace(" ", "_")
                ok = ok and sched in ("daily", "weekdays", "weekends")
                fields["schedule"] = sched
            elif op == "add":
                fields["schedule"] = "daily"
            sd = nn(c["start_date"])
            if sd is not None:
                d = pdate(sd)
                ok = ok and d is not None and d <= as_of
                fields["start_date"] = d
            elif op == "add":
                fields["start_date"] = as_of
        names = {h["name"] for hid, h in habits.items() if h["user_id"] == uid}
        if op == "add":
            hid = nn(c["new_habit_id"])
            ok = ok and hid is not None and int(hid) not in habits and fields["name"] not in names
            if ok:
                habits[int(hid)] = {"user_id": uid, "description": None, "archived": False, **fields}
        else:
            hid = resolve(habits, uid, nn(c["habit_ref"]) or "") if nn(c["habit_ref"]) is not None else None
            ok = ok and hid is not None
            if ok and op == "edit":
                ok = bool(fields) and not ("name" in fields and any(
                    h["name"] == fields["name"] for k, h in habits.items() if h["user_id"] == uid and k != hid))
                if ok:
                    habits[hid].update(fields)
            elif ok and op in ("archive", "unarchive"):
                habits[hid]["archived"] = op == "archive"
            elif ok and op == "delete":
                del habits[hid]
        accepted[c["seq"]] = bool(ok)
    a = C.apply_habit_changes(lg.habits, lg.marks, lg.table("habit_changes"), as_of)
    got = {r.habit_id: {k: getattr(r, k) for k in ("user_id", "name", "description", "schedule",
                                                  "start_date", "archived")}
           for r in a.snapshot.collect()}
    assert got == habits
    assert {r.seq: r.accepted for r in a.results.collect()} == accepted


def test_block_feed(log):
    lg, _ = log
    blocks = {r["block_id"]: {k: r[k] for k in ("user_id", "date", "start_min", "end_min", "task_name",
                                               "category", "priority", "completed")}
              for r in lg.blocks.toPandas().to_dict("records")}

    def overlap(b, skip):
        hits = [(o["start_min"], k) for k, o in blocks.items() if k != skip and o["user_id"] == b["user_id"]
                and o["date"] == b["date"] and b["start_min"] < o["end_min"] and o["start_min"] < b["end_min"]]
        return min(hits)[1] if hits else None

    def text(v):
        v = nn(v)
        return v.strip() if v is not None else None

    accepted, overlaps = {}, {}
    for c in feed(lg.table("block_changes").toPandas()):
        bid, op = c["block_id"], c["op"]
        ok, ov = True, None
        given = {}
        if nn(c["date"]) is not None:
            given["date"] = pdate(c["date"])
        if nn(c["start_time"]) is not None:
            given["start_min"] = ptime(c["start_time"])
        if nn(c["end_time"]) is not None:
            given["end_min"] = ptime(c["end_time"])
        if nn(c["task_name"]) is not None:
            given["task_name"] = text(c["task_name"])
        if nn(c["category"]) is not None:
            given["category"] = text(c["category"]).lower().replace("-", "_").replace(" ", "_")
        if nn(c["priority"]) is not None:
            given["priority"] = pnum(c["priority"])
        if op == "add":
            b = {"user_id": c["user_id"], "date": None, "start_min": None, "end_min": None,
                 "task_name": None, "category": "other", "priority": 2.0, "completed": False, **given}
        elif bid in blocks:
            b = {**blocks[bid], **given}
        else:
            accepted[c["seq"]] = False
            continue
        if op in ("add", "edit"):
            ok = (bid not in blocks) if op == "add" else True
            ok = ok and b["date"] is not None and b["start_min"] is not None and b["end_min"] is not None
            ok = ok and b["end_min"] > b["start_min"] and b["task_name"] is not None
            ok = ok and 1 <= len(b["task_name"]) <= 120 and b["category"] in CATS
            ok = ok and b["priority"] is not None and b["priority"] == int(b["priority"]) and 1 <= b["priority"] <= 3
            if ok:
                ov = overlap(b, bid)
                ok = ov is None
            if ok:
                b["priority"] = int(b["priority"])
                blocks[bid] = b
        elif op in ("done", "undone"):
            blocks[bid]["completed"] = op == "done"
        elif op == "delete":
            del blocks[bid]
        accepted[c["seq"]] = ok
        if ov is not None:
            overlaps[c["seq"]] = ov
    a = C.apply_block_changes(lg.blocks, lg.table("block_changes"))
    got = {r.block_id: {k: getattr(r, k) for k in ("user_id", "date", "start_min", "end_min", "task_name",
                                                  "category", "priority", "completed")}
           for r in a.snapshot.collect()}
    assert got == blocks
    res = a.results.collect()
    assert {r.seq: r.accepted for r in res} == accepted
    assert {r.seq: r.overlap_block_id for r in res if r.overlap_block_id is not None} == overlaps
