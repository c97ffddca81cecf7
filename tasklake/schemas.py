"""Declared schemas of the store tables and the logs the jobs consume.

Nothing is inferred: every read uses one of these, and a file whose columns or
types differ is rejected (see :func:`tasklake.sources.tables.read_table`).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", S), ("username", S), ("email", S), ("password", S),
                ("created_at", TS), ("updated_at", TS))

TASKS = _schema(("id", S), ("user_id", S), ("title", S), ("description", S),
                ("status", S), ("priority", S), ("due_at", TS), ("created_at", TS),
                ("updated_at", TS), ("completed_at", TS), ("deleted_at", TS))

TAGS = _schema(("id", S), ("user_id", S), ("name", S), ("color", S),
               ("created_at", TS), ("updated_at", TS), ("deleted_at", TS))

TASK_TAGS = _schema(("task_id", S), ("tag_id", S), ("user_id", S), ("created_at", TS))

REMINDERS = _schema(("id", S), ("task_id", S), ("user_id", S), ("type", S),
                    ("status", S), ("remind_at", TS), ("attempts", I),
                    ("last_attempt_error", S), ("sent_at", TS), ("created_at", TS),
                    ("updated_at", TS))

LEGACY_ITEMS = _schema(("id", S), ("title", S), ("description", S), ("created_at", TS),
                       ("updated_at", TS), ("status", S), ("user_id", S))

LEGACY_USERS = _schema(("id", S), ("username", S), ("email", S), ("password_hash", S),
                       ("created_at", TS), ("updated_at", TS))

LIST_QUERIES = _schema(("filter_id", L), ("user_id", S), ("query", S), ("saved_at", TS))

API_REQUESTS = _schema(
    ("seq", L), ("received_at", TS), ("user_id", S), ("kind", S), ("target_id", S),
    ("task_id", S), ("tag_id", S), ("ids", S), ("tag_ids", T.ArrayType(S, True)),
    ("title", S), ("description", S), ("priority", S), ("due_at", TS), ("name", S),
    ("color", S), ("type", S), ("remind_at", TS), ("username", S), ("email", S),
    ("password", S))

REQUEST_BODIES = _schema(("body_id", L), ("received_at", TS), ("user_id", S),
                         ("kind", S), ("body", S))

SEND_RESULTS = _schema(("result_id", L), ("reminder_id", S), ("error", S),
                       ("reported_at", TS))

# The five tables of the store, in dependency order.
STORE_TABLES = {
    "users": USERS,
    "tasks": TASKS,
    "tags": TAGS,
    "task_tags": TASK_TAGS,
    "reminders": REMINDERS,
}

ALL_TABLES = {
    **STORE_TABLES,
    "legacy_items": LEGACY_ITEMS,
    "legacy_users": LEGACY_USERS,
    "list_queries": LIST_QUERIES,
    "api_requests": API_REQUESTS,
    "request_bodies": REQUEST_BODIES,
    "send_results": SEND_RESULTS,
}

# Columns of a task as the list call returns it (everything but deleted_at).
TASK_OUTPUT_COLUMNS = ["id", "user_id", "title", "description", "status", "priority",
                       "due_at", "created_at", "updated_at", "completed_at"]

# Domains of the enumerated columns.
TASK_STATUSES = ["todo", "in_progress", "done"]
TASK_PRIORITIES = ["low", "medium", "high"]
REMINDER_TYPES = ["before_due", "due_now"]
REMINDER_STATUSES = ["pending", "processing", "sent", "failed", "cancelled"]
