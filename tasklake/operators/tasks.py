"""Task scans: the live-task view, search and the list call's filters.

Every predicate here is a plain Column, so Catalyst pushes the equality and
range parts into the Parquet scan (``PushedFilters``) and prunes columns; the
search predicate is evaluated right after the scan in the same code-generated
stage.  Repeated extract rows are removed after filtering and projecting, so
the de-duplicating shuffle carries only the columns a query needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklake.functions.text import matches_search, term_matches, unicode_trim
from tasklake.schemas import TASK_OUTPUT_COLUMNS


def live(tasks: DataFrame) -> DataFrame:
    """Tasks that are not soft-deleted (repeats not yet removed)."""
    return tasks.where(F.col("deleted_at").isNull())


def live_tasks(tasks: DataFrame) -> DataFrame:
    """Every live task once, with all columns but ``deleted_at``."""
    return live(tasks).select(*TASK_OUTPUT_COLUMNS).distinct()


def _ts(value) -> Column | None:
    """A time bound as a Column: ISO text or datetime literal, or a column."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.lit(value).cast("timestamp")


def search_predicate(term, title="title", description="description",
                     text: Column | None = None) -> Column:
    """The list call's search: an empty (or blank) term matches everything.

    ``text`` may carry the already lower-cased search text of the row, so that
    a join evaluating many terms per row lower-cases each row only once.
    """
    trimmed = F.coalesce(unicode_trim(term if isinstance(term, Column) else F.lit(term)),
                         F.lit(""))
    hit = term_matches(text, trimmed) if text is not None else \
        matches_search(title, description, trimmed)
    return (trimmed == "") | hit


def range_predicate(column: str, start=None, before=None) -> Column:
    """Half-open ``[start, before)`` on ``column``; each bound optional.

    A given bound excludes NULLs of the column, an absent bound filters
    nothing.  Bounds may be literals or columns; a NULL column bound is
    absent.  Predicates are plain comparisons (NULL is not true in a filter),
    so literal bounds reach the Parquet scan as pushed filters.
    """
    c = F.col(column)
    pred = F.lit(True)
    for bound, lower in ((start, True), (before, False)):
        b = _ts(bound)
        if b is None:
            continue
        test = (c >= b) if lower else (c < b)
        pred = pred & ((b.isNull() | test) if isinstance(bound, Column) else test)
    return pred


def equals_predicate(column: str, value) -> Column:
    """Exact equality; NULL never matches.  A NULL column parameter is absent."""
    if value is None:
        return F.lit(True)
    v = value if isinstance(value, Column) else F.lit(value)
    test = F.col(column) == v
    return (v.isNull() | test) if isinstance(value, Column) else test


def filter_predicate(search=None, status=None, priority=None,
                     created_from=None, created_before=None,
                     due_from=None, due_before=None,
                     completed_from=None, completed_before=None,
                     text: Column | None = None) -> Column:
    """All list-call filters combined with AND; each parameter optional."""
    pred = F.lit(True)
    if search is not None:
        pred = pred & search_predicate(search, text=text)
    pred = pred & equals_predicate("status", status) & equals_predicate("priority", priority)
    pred = pred & range_predicate("created_at", created_from, created_before)
    pred = pred & range_predicate("due_at", due_from, due_before)
    pred = pred & range_predicate("completed_at", completed_from, completed_before)
    return pred


def search_tasks(tasks: DataFrame, term: str) -> DataFrame:
    """Live tasks matching the search term: id and user_id."""
    return (live(tasks).where(search_predicate(term))
            .select("id", "user_id").distinct())


def filter_status(tasks: DataFrame, status: str) -> DataFrame:
    """Live tasks whose stored status equals ``status`` exactly."""
    return (live(tasks).where(equals_predicate("status", status))
            .select("id", "user_id", "status").distinct())


def filter_priority(tasks: DataFrame, priority: str) -> DataFrame:
    """Live tasks whose stored priority equals ``priority`` exactly."""
    return (live(tasks).where(equals_predicate("priority", priority))
            .select("id", "user_id", "priority").distinct())


def filter_time_ranges(tasks: DataFrame, created_from=None, created_before=None,
                       due_from=None, due_before=None,
                       completed_from=None, completed_before=None) -> DataFrame:
    """Live tasks inside the given half-open ranges."""
    pred = filter_predicate(created_from=created_from, created_before=created_before,
                            due_from=due_from, due_before=due_before,
                            completed_from=completed_from, completed_before=completed_before)
    return (live(tasks).where(pred)
            .select("id", "user_id", "created_at", "due_at", "completed_at")
            .distinct())


def utc(value: str | dt.datetime) -> Column:
    """A UTC instant literal from ISO text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat()
    return F.lit(value).cast("timestamp")


def daily_backlog(tasks: DataFrame) -> DataFrame:
    """Per UTC day: tasks created, completed and deleted, and those open and overdue at its end.

    A task is open from its creation until it is completed or deleted, by
    these times alone.  Each task adds a few dated changes, which are summed
    by day before the running totals; those run over one row per calendar day.
    """
    day = lambda c: F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
    t = tasks.where(F.col("created_at").isNotNull()).select(
        "id", "created_at", "completed_at", "deleted_at", "due_at").distinct().select(
        *[day(f"{c}_at").alias(c) for c in ("created", "completed", "deleted", "due")])
    closed = F.least("completed", "deleted")
    late = F.when(F.col("due").isNotNull(), F.greatest("created", "due"))
    counts = ["created", "completed", "deleted", "opened", "overdue"]

    def change(date, **amounts):
        return F.struct(date.alias("day"), *[F.lit(amounts.get(c, 0)).alias(c) for c in counts])

    def span(start, name):
        lasts = start.isNotNull() & (closed.isNull() | (start < closed))
        return [change(F.when(lasts, start), **{name: 1}), change(F.when(lasts, closed), **{name: -1})]

    changes = F.array(*[change(F.col(c), **{c: 1}) for c in counts[:3]],
                      *span(F.col("created"), "opened"), *span(late, "overdue"))
    by_day = t.select(F.inline(changes)).where("day IS NOT NULL").groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
    seen = F.when(F.col("created") + F.col("completed") + F.col("deleted") > 0, F.col("day"))
    days = by_day.agg(F.min(seen).alias("low"), F.max(seen).alias("high")).where("low IS NOT NULL").select(
        F.explode(F.sequence("low", "high")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return days.join(by_day, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts[:3]],
        total("opened").alias("open_at_end"), total("overdue").alias("overdue_at_end"))
