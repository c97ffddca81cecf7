"""Small helpers for building test frames and comparing results."""

from __future__ import annotations

import datetime as dt

from tasklake import schemas


def ts(text: str | None):
    """A UTC datetime from ISO text (None stays None)."""
    if text is None:
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def frame(spark, schema, rows: list[dict]):
    """A DataFrame of ``schema`` from dicts; missing keys are NULL."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def api(spark, rows):
    return frame(spark, schemas.API_REQUESTS, rows)


def users(spark, rows):
    return frame(spark, schemas.USERS, rows)


def tasks(spark, rows):
    return frame(spark, schemas.TASKS, rows)


def tags(spark, rows):
    return frame(spark, schemas.TAGS, rows)


def links(spark, rows):
    return frame(spark, schemas.TASK_TAGS, rows)


def reminders(spark, rows):
    return frame(spark, schemas.REMINDERS, rows)


def uid(n: int) -> str:
    """A made-up UUID for tests, distinct per ``n``."""
    return f"00000000-0000-4000-8000-{n:012d}"


def rows_by(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def utc_naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value
