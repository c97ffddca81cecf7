"""Upgrading old extracts and the data steps of the schema migrations.

Old extracts use the former table and column names; the upgrade gives absent
columns the defaults their migrations added.  Backfills fill the columns that
later became NOT NULL, and the blocking checks count what would stop the next
constraint from being added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklake.operators.reminders import NOW, instant


class BlockingRows(RuntimeError):
    """A migration cannot proceed: rows still break the next constraint."""


def upgrade_legacy_tables(legacy_items: DataFrame) -> DataFrame:
    """Legacy items in the tasks schema; priority defaults to medium."""
    items = legacy_items.distinct()
    null_ts = F.lit(None).cast("timestamp")
    return items.select(
        "id", "user_id", "title", "description", "status", F.lit("medium").alias("priority"),
        null_ts.alias("due_at"), "created_at", "updated_at", null_ts.alias("completed_at"),
        null_ts.alias("deleted_at"))


def upgrade_legacy_users(legacy_users: DataFrame) -> DataFrame:
    """Legacy accounts in the users schema (password_hash becomes password)."""
    return legacy_users.select("id", "username", "email",
                               F.col("password_hash").alias("password"), "created_at",
                               "updated_at")


def backfill_due_at(tasks: DataFrame, now=NOW) -> DataFrame:
    """The tasks table with every NULL due_at filled (creation, update or now)."""
    return tasks.withColumn("due_at", F.coalesce("due_at", "created_at", "updated_at",
                                                 instant(now)))


def backfilled_due_dates(tasks: DataFrame, now=NOW) -> DataFrame:
    """One row per task id whose due_at was NULL: id and the filled due_at."""
    missing = tasks.where(F.col("due_at").isNull()).select("id", "created_at", "updated_at").distinct()
    return missing.select("id", F.coalesce("created_at", "updated_at", instant(now)).alias("due_at"))


def backfill_link_owner(task_tags: DataFrame, tasks: DataFrame, tags: DataFrame) -> DataFrame:
    """Links with the owner filled where task and tag share one; repeats once.

    Deleted tasks and tags count.  Links that already have an owner keep it.
    """
    links = task_tags.distinct()
    towner = tasks.select(F.col("id").alias("_tid"), F.col("user_id").alias("_tu")).distinct()
    gowner = tags.select(F.col("id").alias("_gid"), F.col("user_id").alias("_gu")).distinct()
    j = (links.join(towner, F.col("task_id") == F.col("_tid"), "left")
         .join(gowner, F.col("tag_id") == F.col("_gid"), "left"))
    filled = F.when(F.col("user_id").isNull() & (F.col("_tu") == F.col("_gu")), F.col("_tu")) \
        .otherwise(F.col("user_id"))
    return j.select("task_id", "tag_id", filled.alias("user_id"), "created_at",
                    F.col("user_id").isNull().alias("_was_null"))


def link_owner_report(backfilled: DataFrame) -> DataFrame:
    """The links that had no owner: task_id, tag_id and the owner after the backfill."""
    return backfilled.where(F.col("_was_null")).select("task_id", "tag_id", "user_id")


def migration_checks(upgraded_tasks: DataFrame, backfilled_links: DataFrame,
                     reminders: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows that block each later constraint, one row per check."""
    r = reminders.distinct()
    g = tags.distinct()
    slots = (r.groupBy("task_id", "user_id", "type", "remind_at").count()
             .where(F.col("count") > 1))
    names = (g.where(F.col("user_id").isNotNull() & F.col("name").isNotNull())
             .groupBy("user_id", "name").count().where(F.col("count") > 1))

    def n(df, name):
        return df.agg(F.count("*").alias("blocking_rows")).select(
            F.lit(name).alias("check_name"), "blocking_rows")

    parts = [n(upgraded_tasks.where(F.col("due_at").isNull()), "null_due_at"),
             n(backfilled_links.where(F.col("user_id").isNull()), "link_owner_unresolved"),
             n(slots, "duplicate_reminder_slots"),
             n(names, "duplicate_tag_names")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_if_blocking(report_rows: list, ignore=("null_due_at",)) -> None:
    """Fail the migration when any blocking count (but the ignored ones) is positive."""
    bad = {r["check_name"]: r["blocking_rows"] for r in report_rows
           if r["check_name"] not in ignore and r["blocking_rows"] > 0}
    if bad:
        raise BlockingRows(f"rows block the next constraints: {bad}")
