"""The log snapshots and raw feeds, one Parquet table each under a root folder.

Only the declared columns are selected, so Parquet column pruning keeps wide text
columns (journals, notes) out of scans that do not ask for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names of every table this library reads, in stored order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "habits": [
        "habit_id", "user_id", "name", "description", "schedule", "start_date", "archived",
        "created_at",
    ],
    "habit_records": ["habit_id", "user_id", "date", "completed", "note", "updated_at"],
    "time_blocks": [
        "block_id", "user_id", "date", "start_min", "end_min", "task_name", "category",
        "priority", "completed", "created_at",
    ],
    "daily_records": [
        "user_id", "date", "sleep_hours", "energy_level", "mood_score", "exercise_minutes",
        "interruptions", "journal", "productivity_score", "updated_at",
    ],
    "user_logins": ["login_id", "user_name", "login_at", "device"],
    "habit_changes": [
        "seq", "changed_at", "op", "user_id", "new_habit_id", "habit_ref", "name",
        "description", "schedule", "start_date",
    ],
    "mark_changes": ["seq", "changed_at", "op", "user_id", "habit_ref", "date", "note"],
    "block_changes": [
        "seq", "changed_at", "op", "block_id", "user_id", "date", "start_time", "end_time",
        "task_name", "category", "priority",
    ],
    "day_changes": [
        "seq", "changed_at", "op", "user_id", "date", "sleep_hours", "energy_level",
        "mood_score", "exercise_minutes", "interruptions", "journal", "productivity_score",
        "clear",
    ],
    "daily_import": [
        "source_file", "user_id", "date", "sleep_hours", "energy_level", "mood_score",
        "exercise_minutes", "interruptions", "habits_planned", "habits_completed",
        "planned_task_hours", "completed_task_hours", "planned_study_hours", "study_hours",
        "planned_deep_work_hours", "deep_work_hours", "productivity_score",
    ],
    "photo_uploads": [
        "upload_id", "user_id", "date", "source_path", "size_bytes", "caption", "uploaded_at",
    ],
    "score_requests": [
        "request_id", "user_id", "date", "sleep_hours", "energy_level", "mood_score",
        "exercise_minutes", "interruptions", "habits_planned", "habits_completed",
        "planned_task_hours", "completed_task_hours", "planned_study_hours", "study_hours",
        "planned_deep_work_hours", "deep_work_hours", "prev_productivity_score", "requested_at",
    ],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the log or its feeds from ``root/<name>.parquet``."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
