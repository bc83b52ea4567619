"""Validation of change requests and uploads as table jobs.

Each validator returns every request once (repeated deliveries share a ``seq`` and
count once) with its normalised values, a ``valid`` flag and the first failing rule as
``reason``.  Rules are column expressions; nothing is checked row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import parse_date_text
from daytally.functions.numbers import is_whole, parse_number_text, parse_time_text
from daytally.functions.text import blank_to_null, normalise_choice, strip_ws
from daytally.operators.blocks import CATEGORIES, block_stats
from daytally.operators.habits import habit_counts, habit_resolve
from daytally.operators.replay import scan_groups

SCHEDULES = ["daily", "weekdays", "weekends"]
DAY_FIELDS = ["sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions",
              "productivity_score", "journal"]
# Inclusive ranges of patched daily-record values, and which must be whole numbers.
DAY_RANGES = {
    "sleep_hours": (0, 24, False),
    "energy_level": (1, 10, True),
    "mood_score": (1, 10, True),
    "exercise_minutes": (0, 1440, False),
    "interruptions": (0, 500, True),
    "productivity_score": (0, 100, False),
}
# Image file suffixes admitted as day photos, compared lower-cased.
IMAGE_SUFFIXES = [".jpg", ".jpeg", ".png", ".gif", ".webp", ".heic", ".bmp"]
MAX_PHOTO_BYTES = 25 * 1024 * 1024


def once(changes: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries of a change are identical rows, so a hash
    distinct over the whole row removes them."""
    return changes.distinct()


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The text of the first failing rule, NULL when all pass."""
    expr = None
    for failed, text in rules:
        expr = F.when(failed, F.lit(text)) if expr is None else expr.when(failed, F.lit(text))
    return expr


def validate_habits(changes: DataFrame, as_of) -> DataFrame:
    """Habit add and edit requests, normalised; name clashes are not checked here."""
    c = once(changes).where(F.col("op").isin("add", "edit"))
    add = F.col("op") == "add"
    name = strip_ws("name")
    desc = strip_ws("description")
    sched = normalise_choice("schedule")
    start = parse_date_text("start_date")
    name_given = F.col("name").isNotNull()
    bad_name = F.when(add, ~name_given | ~F.length(name).between(1, 80)) \
        .otherwise(name_given & ~F.length(name).between(1, 80))
    bad_desc = F.col("description").isNotNull() & (F.length(desc) > 500)
    bad_sched = F.col("schedule").isNotNull() & ~sched.isin(SCHEDULES)
    bad_start = F.col("start_date").isNotNull() & (start.isNull() | (start > F.lit(as_of)))
    reason = first_failure([
        (bad_name, "name must be 1-80 characters"),
        (bad_desc, "description is longer than 500 characters"),
        (bad_sched, "schedule must be daily, weekdays or weekends"),
        (bad_start, "start date is invalid or in the future"),
    ])
    return c.select(
        "seq", "op",
        F.when(name_given & ~bad_name, name).alias("name"),
        F.when(~bad_desc, F.when(F.length(desc) > 0, desc)).alias("description"),
        F.when(F.col("schedule").isNull() & add, F.lit("daily"))
        .when(~bad_sched, sched).alias("schedule"),
        F.when(F.col("start_date").isNull() & add, F.lit(as_of).cast("date"))
        .when(~bad_start, start).alias("start_date"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def validate_habit_marks(habits: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Done and missed requests: the habit resolves within the user, the date is real,
    not after as_of and not before the habit's start, and the note fits."""
    c = once(changes).where(F.col("op").isin("done", "missed"))
    resolved = habit_resolve(habits, c.select("user_id", "habit_ref"))
    starts = habits.select(F.col("habit_id").alias("_hid"), F.col("start_date").alias("_start"))
    j = c.join(resolved, ["user_id", "habit_ref"], "left") \
        .join(starts, F.col("habit_id") == F.col("_hid"), "left")
    d = parse_date_text("date")
    note = strip_ws("note")
    bad_note = F.col("note").isNotNull() & (F.length(note) > 500)
    reason = first_failure([
        (F.col("habit_id").isNull(), "habit not found"),
        (d.isNull(), "date is invalid"),
        (d > F.lit(as_of), "date is in the future"),
        (d < F.col("_start"), "date is before the habit's start date"),
        (bad_note, "note is longer than 500 characters"),
    ])
    return j.select(
        "seq", "user_id", "habit_id",
        d.alias("date"),
        (F.col("op") == "done").alias("completed"),
        F.when(~bad_note, F.when(F.length(note) > 0, note)).alias("note"),
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


BLOCK_TEXT = ["date", "start_time", "end_time", "task_name", "category", "priority"]


def trim_block_text(changes: DataFrame) -> DataFrame:
    """Block change rows with every text field trimmed once (NULL stays NULL)."""
    return changes.withColumns({c: strip_ws(c) for c in BLOCK_TEXT})


def block_field_rules() -> dict[str, Column]:
    """Parsed block fields of trimmed change rows (NULL where not given or invalid)."""
    return {
        "date": parse_date_text("date", trimmed=True),
        "start_min": parse_time_text("start_time", trimmed=True),
        "end_min": parse_time_text("end_time", trimmed=True),
        "task_name": F.col("task_name"),
        "category": F.translate(F.lower(F.col("category")), "- ", "__"),
        "priority": parse_number_text("priority", trimmed=True),
    }


def parsed_blocks(changes: DataFrame) -> DataFrame:
    """Block change rows with each text field trimmed and parsed once, as ``p_*``
    columns, and ``g_*`` flags for the fields a change gives."""
    t = trim_block_text(changes)
    p = block_field_rules()
    return t.select("*", *[v.alias(f"p_{k}") for k, v in p.items()],
                    *[F.col(c).isNotNull().alias(f"g_{c}") for c in BLOCK_TEXT])


def validate_blocks(changes: DataFrame) -> DataFrame:
    """Block add requests field by field (no overlap checks)."""
    c = parsed_blocks(once(changes).where(F.col("op") == "add"))
    bad_date = F.col("p_date").isNull()
    bad_start = F.col("p_start_min").isNull()
    bad_end = F.col("p_end_min").isNull()
    bad_order = ~bad_start & ~bad_end & (F.col("p_end_min") <= F.col("p_start_min"))
    bad_task = F.col("task_name").isNull() | ~F.length("p_task_name").between(1, 120)
    cat = F.coalesce(F.when(F.col("g_category"), F.col("p_category")), F.lit("other"))
    bad_cat = ~cat.isin(CATEGORIES)
    pri = F.when(~F.col("g_priority"), F.lit(2.0)).otherwise(F.col("p_priority"))
    bad_pri = pri.isNull() | ~is_whole(pri) | ~pri.between(1, 3)
    flags = c.select(
        "seq", "block_id", "user_id", "p_date", "p_start_min", "p_end_min", "p_task_name",
        cat.alias("_cat"), pri.alias("_pri"),
        bad_date.alias("b1"), bad_start.alias("b2"), bad_end.alias("b3"), bad_order.alias("b4"),
        bad_task.alias("b5"), bad_cat.alias("b6"), bad_pri.alias("b7"))
    reason = first_failure([
        (F.col("b1"), "date is invalid"),
        (F.col("b2"), "start time is not a valid HH:MM"),
        (F.col("b3"), "end time is not a valid HH:MM"),
        (F.col("b4"), "end time must be after start time"),
        (F.col("b5"), "task name must be 1-120 characters"),
        (F.col("b6"), "unknown category"),
        (F.col("b7"), "priority must be 1, 2 or 3"),
    ])
    return flags.select(
        "seq", "block_id", "user_id",
        F.col("p_date").alias("date"),
        F.col("p_start_min").alias("start_min"),
        F.col("p_end_min").alias("end_min"),
        F.when(~F.col("b5"), F.col("p_task_name")).alias("task_name"),
        F.when(~F.col("b6"), F.col("_cat")).alias("category"),
        F.when(~F.col("b7"), F.col("_pri").cast("int")).alias("priority"),
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def day_patch_columns() -> tuple[dict[str, Column], list[tuple[Column, str]], Column, Column]:
    """Parsed patch values, the value rules, the set of given fields and the set of
    cleared fields of daily-record change rows."""
    vals, rules = {}, []
    for f, (lo, hi, whole) in DAY_RANGES.items():
        v = parse_number_text(f)
        given = F.col(f).isNotNull()
        bad = given & (v.isNull() | ~v.between(lo, hi) | (~is_whole(v) if whole else F.lit(False)))
        rules.append((bad, f"{f} is not a number in {lo}-{hi}" + (" (whole)" if whole else "")))
        vals[f] = F.when(given & ~bad, v.cast("int") if whole else v)
    journal = strip_ws("journal")
    bad_j = F.col("journal").isNotNull() & (F.length(journal) > 20000)
    rules.append((bad_j, "journal is longer than 20,000 characters"))
    vals["journal"] = F.when(~bad_j & (F.length(journal) > 0), journal)
    given = F.filter(F.array(*[
        F.when(F.col(f).isNotNull() & ((F.length(journal) > 0) if f == "journal" else F.lit(True)),
               F.lit(f)) for f in DAY_FIELDS]), lambda x: x.isNotNull())
    blank_journal = F.when(F.col("journal").isNotNull() & (F.length(journal) == 0),
                           F.array(F.lit("journal"))).otherwise(F.array().cast("array<string>"))
    cleared = F.array_distinct(F.concat(F.coalesce(F.col("clear"), F.array().cast("array<string>")),
                                        blank_journal))
    return vals, rules, given, cleared


def validate_daily_records(changes: DataFrame, as_of, *more: Column) -> DataFrame:
    """Daily-record patches: date, value ranges, whole numbers, journal length and the
    clear list (known field names, no field both given and cleared, something to do).
    ``more`` columns of the changes are added to the result."""
    c = once(changes).where(F.col("op") == "record")
    vals, rules, given, cleared = day_patch_columns()
    d = parse_date_text("date")
    clear_list = F.coalesce(F.col("clear"), F.array().cast("array<string>"))
    unknown = F.exists(clear_list, lambda x: ~x.isin(DAY_FIELDS))
    # A blank journal is given too, though it clears the field.
    both = (F.size(F.array_intersect(given, clear_list)) > 0) | (
        F.col("journal").isNotNull() & F.array_contains(clear_list, "journal"))
    nothing = (F.size(given) == 0) & (F.size(cleared) == 0)
    reason = first_failure([
        (d.isNull(), "date is invalid"),
        (d > F.lit(as_of), "date is in the future"),
        *rules,
        (unknown, "clear names an unknown field"),
        (both, "a field is both given and cleared"),
        (nothing, "the patch sets and clears nothing"),
    ])
    return c.select(
        "seq", "user_id", d.alias("date"),
        *[vals[f].alias(f) for f in ["sleep_hours", "energy_level", "mood_score",
                                     "exercise_minutes", "interruptions", "productivity_score",
                                     "journal"]],
        reason.isNull().alias("valid"), reason.alias("reason"), *more,
    )


def user_register(logins: DataFrame) -> DataFrame:
    """One row per exact user name: the smallest login_id is the user's id, with its
    login time, the number of distinct logins and the latest login time."""
    d = logins.distinct()
    return d.groupBy("user_name").agg(
        F.min("login_id").alias("user_id"),
        F.min_by("login_at", "login_id").alias("first_login_at"),
        F.max("login_at").alias("last_login_at"),
        F.count(F.lit(1)).alias("logins"),
    ).select("user_name", "user_id", "first_login_at", "last_login_at", "logins")


def constraint_audit(users: DataFrame, habits: DataFrame, marks: DataFrame,
                     blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Violations of the log's uniqueness, reference and check rules, one row per rule.

    One aggregate per table computes its row count, distinct keys and check failures
    in a single scan; references are one anti join each."""
    u = users.select("user_id").distinct()
    hk = habits.select("habit_id", F.col("user_id").alias("_owner"))

    def orphan_count(df: DataFrame) -> Column:
        return df.join(u, "user_id", "left_anti").agg(F.count(F.lit(1))).first()[0]

    h = habits.agg(
        (F.count(F.lit(1)) - F.count_distinct("user_id", "name")).alias("unique_name"),
        F.count_if(~F.coalesce(F.col("schedule").isin(SCHEDULES), F.lit(False))).alias("schedule"),
    ).first()
    m = marks.join(hk, "habit_id", "left").agg(
        (F.count(F.lit(1)) - F.count_distinct("habit_id", "date")).alias("unique_key"),
        F.count_if(F.col("_owner").isNull()).alias("habit"),
        F.count_if(F.col("_owner").isNotNull() & (F.col("user_id") != F.col("_owner"))).alias("owner"),
    ).first()
    b = blocks.agg(
        (F.count(F.lit(1)) - F.count_distinct("block_id")).alias("unique_id"),
        F.count_if(F.col("end_min") <= F.col("start_min")).alias("time_order"),
        F.count_if(~F.col("category").isin(CATEGORIES)).alias("category"),
        F.count_if(~F.col("priority").between(1, 3)).alias("priority"),
    ).first()
    out_of_range = (~F.col("sleep_hours").between(0, 24) | ~F.col("energy_level").between(1, 10)
                    | ~F.col("mood_score").between(1, 10) | ~F.col("exercise_minutes").between(0, 1440)
                    | (F.col("interruptions") < 0) | ~F.col("productivity_score").between(0, 100))
    r = records.agg(
        (F.count(F.lit(1)) - F.count_distinct("user_id", "date")).alias("unique_key"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("range"),
    ).first()
    rows = [
        ("habits", "unique_name", h["unique_name"]), ("habits", "schedule", h["schedule"]),
        ("habits", "user", orphan_count(habits)),
        ("habit_records", "unique_key", m["unique_key"]), ("habit_records", "habit", m["habit"]),
        ("habit_records", "owner", m["owner"]),
        ("time_blocks", "unique_id", b["unique_id"]), ("time_blocks", "time_order", b["time_order"]),
        ("time_blocks", "category", b["category"]), ("time_blocks", "priority", b["priority"]),
        ("time_blocks", "user", orphan_count(blocks)),
        ("daily_records", "unique_key", r["unique_key"]), ("daily_records", "range", r["range"]),
        ("daily_records", "user", orphan_count(records)),
    ]
    spark = habits.sparkSession
    return spark.createDataFrame([(t, k, int(v)) for t, k, v in rows],
                                 "table_name string, rule string, violations bigint")


def free_path(tried: dict[str, int], upload) -> tuple[int, str]:
    """The first free path of an upload on its day.

    ``tried`` holds all taken names, each with the last number that was tried for it: lower ones
    stay taken, so many files of one name take one step each."""
    name, number = upload.file, tried.get(upload.file)
    if number is not None:
        while name in tried:
            number += 1
            name = f"{upload.stem}_{number}{upload.suffix}"
        tried[upload.file] = number
    tried[name] = 0
    return upload.upload_id, f"{upload.date:%Y-%m-%d}/{name}"


def photo_manifest(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Admit day photos by suffix, size, owning daily record and caption length, and
    give each admitted file of a user-day a unique stored path ('YYYY-MM-DD/name', then
    'stem_1suffix', 'stem_2suffix' ... in upload_id order).  Only the manifest is
    built; no file bytes are read or copied."""
    u = uploads.distinct()
    name = F.regexp_extract(F.col("source_path"), r"([^/]*)$", 1)
    dot = F.length(name) - F.locate(".", F.reverse(name)) + 1
    has_dot = F.locate(".", F.reverse(name)) > 0
    suffix = F.when(has_dot, F.substring(name, dot, 1 << 20)).otherwise(F.lit(""))
    stem = F.when(has_dot, F.substring(name, 1, dot - 1)).otherwise(name)
    has_rec = records.select("user_id", "date").distinct().withColumn("_rec", F.lit(True))
    j = u.join(has_rec, ["user_id", "date"], "left").select(
        "*", name.alias("_name"), suffix.alias("_suffix"), stem.alias("_stem"),
        strip_ws("caption").alias("_cap"))
    reason = first_failure([
        (~F.lower(F.col("_suffix")).isin(IMAGE_SUFFIXES), "not an image file"),
        (F.col("size_bytes") > MAX_PHOTO_BYTES, "file is larger than 25 MiB"),
        (F.col("_rec").isNull(), "no daily record for that day"),
        (F.length("_cap") > 300, "caption is longer than 300 characters"),
    ])
    j = j.withColumn("reject_reason", reason)
    files = j.where(F.col("reject_reason").isNull()).select(
        "upload_id", "user_id", "date", F.col("_name").alias("file"), F.col("_stem").alias("stem"), F.col("_suffix").alias("suffix"))
    named = scan_groups(files, ["user_id", "date"], ["upload_id"], dict, free_path, "upload_id long, stored_path string")
    return j.join(named, "upload_id", "left").select(
        "upload_id", "user_id", "date", "stored_path",
        F.when(F.col("reject_reason").isNull(), F.when(F.length("_cap") > 0, F.col("_cap")))
        .alias("caption"),
        "reject_reason",
    )


def admit(day: list[int], request) -> tuple[int, bool] | None:
    """Take the minutes of a stored block, or of a request if all of them are free.

    ``day`` holds one number whose bits are the day's taken minutes."""
    minutes = (1 << request.end_min) - (1 << request.start_min)
    free = not day[0] & minutes
    if free or request.stored:
        day[0] |= minutes
    return None if request.stored else (request.seq, free)


def block_admission(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Admit valid add requests in seq order per (user_id, date): a request is rejected
    when it overlaps a stored block or an earlier admitted request; a rejected request
    blocks nothing.

    Each day's stored blocks and then its requests pass by once, against a bitmap of the
    1,440 minutes, so work and memory don't depend on how many blocks overlap."""
    key = ["user_id", "date"]
    r = requests.where(F.col("valid")).join(blocks.select("block_id"), "block_id", "left_anti") \
        .select("seq", "block_id", *key, "start_min", "end_min")
    taken = blocks.join(r.select(*key).distinct(), key, "left_semi").select(*key, "start_min", "end_min").distinct() \
        .select(F.lit(-1).cast("long").alias("seq"), *key, "start_min", "end_min", F.lit(True).alias("stored"))
    stream = taken.unionByName(r.select("seq", *key, "start_min", "end_min", F.lit(False).alias("stored")))
    verdicts = scan_groups(stream.withColumn("later", ~F.col("stored")), key, ["later", "seq"], lambda: [0], admit,
                           "seq long, admitted boolean")
    return r.join(verdicts, "seq").select("seq", "block_id", *key, "admitted")


def day_detail(records: DataFrame, blocks: DataFrame, habits: DataFrame, marks: DataFrame,
               manifest: DataFrame, start=None, end=None) -> DataFrame:
    """Everything logged for each (user_id, date) in range that has a record, a block or
    a mark: the record's measures, a 30-character journal preview, admitted photo
    paths in upload_id order, block totals and habit counts."""
    from daytally.operators.common import in_period
    rec = in_period(records, start, end)
    blk = in_period(blocks, start, end)
    mk = in_period(marks, start, end)
    keys = rec.select("user_id", "date").union(blk.select("user_id", "date")) \
        .union(mk.select("user_id", "date")).distinct()
    st = block_stats(blk).select("user_id", "date", "block_count", "planned_hours", "completed_hours")
    hc = habit_counts(keys, habits, mk)
    ph = in_period(manifest, start, end).where(F.col("stored_path").isNotNull()) \
        .groupBy("user_id", "date").agg(F.array_sort(F.collect_list(
            F.struct("upload_id", "stored_path"))).alias("_ph"))
    r = rec.select("user_id", "date", "sleep_hours", "energy_level", "mood_score",
                   "exercise_minutes", "interruptions", "productivity_score",
                   F.substring("journal", 1, 30).alias("journal_preview"),
                   F.lit(True).alias("_rec"))
    j = keys.join(r, ["user_id", "date"], "left").join(st, ["user_id", "date"], "left") \
        .join(hc, ["user_id", "date"], "left").join(ph, ["user_id", "date"], "left")
    return j.select(
        "user_id", "date", F.coalesce(F.col("_rec"), F.lit(False)).alias("has_record"),
        "sleep_hours", "energy_level", "mood_score", "exercise_minutes", "interruptions",
        "productivity_score", "journal_preview",
        F.coalesce(F.transform("_ph", lambda x: x["stored_path"]),
                   F.array().cast("array<string>")).alias("photos"),
        F.coalesce(F.col("block_count"), F.lit(0)).cast("long").alias("block_count"),
        F.coalesce(F.col("planned_hours"), F.lit(0.0)).alias("planned_hours"),
        F.coalesce(F.col("completed_hours"), F.lit(0.0)).alias("completed_hours"),
        "habits_planned", "habits_completed",
    )
