"""Upkeep of the store: repairing broken rules, standard spellings and purging.

Each operation first finds the few rows it concerns, on narrow columns, and
then joins that small table to the store tables, which are read and written
once.  Every function returns the new tables and the rows that tell what was
done.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions.text import simple_lower, unicode_trim
from tasklake.operators.legacy import backfill_due_at, backfill_link_owner
from tasklake.operators.reminders import NOW, instant
from tasklake.schemas import TASK_PRIORITIES, TASK_STATUSES
from tasklake.session import cut_lineage
from tasklake.sources import snapshot

RETENTION_DAYS = 30


def _rows(df: DataFrame, table: str, *more: str) -> DataFrame:
    """(table_name, row_key, *more) of rows with an id, or of links."""
    key = F.col("id") if "id" in df.columns else F.concat_ws("|", "task_id", "tag_id")
    return df.select(F.lit(table).alias("table_name"), key.alias("row_key"), *more)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Clashing tags ----------------------------------------------------------------

def _clashing_tags(tags: DataFrame) -> DataFrame:
    """Tags whose owner has a better tag of the same name: (id, kept, live).

    A live tag is better than a deleted one, then the earliest created (NULL
    last), then the lowest id.
    """
    rank = F.struct(F.col("deleted_at").isNotNull(), F.col("created_at").isNull(), "created_at", "id")
    best = tags.where("user_id IS NOT NULL AND name IS NOT NULL").groupBy("user_id", "name").agg(
        F.min(rank).alias("best"), F.count("*").alias("n")).where("n > 1")
    return tags.join(best, ["user_id", "name"]).where(F.col("id") != F.col("best.id")).select(
        "id", F.col("best.id").alias("kept"), F.col("deleted_at").isNull().alias("live"))


def _pass_links(links: DataFrame, clashing: DataFrame) -> DataFrame:
    """``links`` without those of clashing tags; links of live ones pass to the kept tag unless it has them."""
    named = clashing.withColumnRenamed("id", "tag_id")
    rest = links.join(named, "tag_id", "left_anti")
    passed = cut_lineage(links.join(named.where("live"), "tag_id").groupBy("task_id", F.col("kept").alias("tag_id")).agg(
        F.min_by(F.struct("user_id", "created_at"), F.struct(F.col("created_at").isNull(), "created_at")).alias("link")))
    there = rest.join(passed, ["task_id", "tag_id"], "left_semi")
    return rest.unionByName(passed.join(there, ["task_id", "tag_id"], "left_anti").select(
        "task_id", "tag_id", "link.user_id", "link.created_at"))


# Repair -----------------------------------------------------------------------

def repair_store(store: dict, now=NOW) -> tuple[dict, DataFrame]:
    """Tables that meet the key and ownership rules, and the rows taken out of them.

    Due times and link owners are filled first.  Rows then leave for the first
    reason that holds: ``no_owner`` (tasks and tags of no user), ``no_parent``
    (links and reminders whose task or tag is not left with the same owner),
    ``name_taken`` (tags that share owner and name with a better one; links
    of live ones pass to it) and ``slot_taken`` (reminders in a slot that an
    earlier one holds).
    """
    users, every_task, every_tag, every_reminder = (store[name] for name in ("users", "tasks", "tags", "reminders"))

    # Rows that break a rule are found on narrow columns and kept apart.  They are few as a rule, so that the joins
    # that take them out of the tables leave the other rows where they are.
    owners = users.select(F.col("id").alias("user_id")).distinct()
    lost_tasks = cut_lineage(every_task.select("id", "user_id").join(owners, "user_id", "left_anti").select("id").distinct())
    lost_tags = cut_lineage(every_tag.select("id", "user_id").join(owners, "user_id", "left_anti").select("id").distinct())
    tasks, owned = every_task.join(lost_tasks, "id", "left_anti"), every_tag.join(lost_tags, "id", "left_anti")

    def parents(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("id").alias(name), "user_id").distinct()

    key = ["task_id", "tag_id"]
    links = cut_lineage(backfill_link_owner(store["task_tags"], every_task, every_tag).drop("_was_null"))
    ends = [(parents(tasks, "task_id"), ["task_id", "user_id"]), (parents(owned, "tag_id"), ["tag_id", "user_id"])]
    strays = cut_lineage(reduce(DataFrame.unionByName, [
        links.select(*key, "user_id").join(end, on, "left_anti").select(*key) for end, on in ends]).distinct())
    # A link whose key stands twice stays if one of its rows has both parents.
    held = cut_lineage(links.select(*key, "user_id").join(strays, key, "left_semi"))
    for end, on in ends:
        held = held.join(end, on)
    orphans = cut_lineage(strays.join(held, key, "left_anti"))
    links = links.join(orphans, key, "left_anti")

    clashing = cut_lineage(_clashing_tags(owned.select("id", "user_id", "name", "created_at", "deleted_at").distinct()))
    dropped = links.select(*key).join(clashing.where("NOT live").select(F.col("id").alias("tag_id")), "tag_id", "left_semi")

    parted = cut_lineage(every_reminder.select("id", "task_id", "user_id").join(
        parents(tasks, "task_id"), ["task_id", "user_id"], "left_anti").select("id").distinct())
    attached = every_reminder.join(parted, "id", "left_anti")
    slot = ["task_id", "user_id", "type", "remind_at"]
    first = F.min(F.struct(F.col("created_at").isNull(), "created_at", "id")).alias("first")
    taken = cut_lineage(attached.groupBy(*slot).agg(first, F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"))
    late = cut_lineage(attached.select("id", *slot).join(taken, slot).where(F.col("id") != F.col("first.id")).select("id").distinct())

    out = _union([_rows(rows, table).withColumn("reason", F.lit(reason)) for rows, table, reason in (
        (lost_tasks, "tasks", "no_owner"), (lost_tags, "tags", "no_owner"), (orphans, "task_tags", "no_parent"),
        (parted, "reminders", "no_parent"), (clashing, "tags", "name_taken"), (dropped, "task_tags", "name_taken"),
        (late, "reminders", "slot_taken"))])
    repaired = {
        "users": users, "tasks": backfill_due_at(tasks, now), "tags": owned.join(clashing, "id", "left_anti"),
        "task_tags": _pass_links(links, clashing).select(*store["task_tags"].columns),
        "reminders": attached.join(late, "id", "left_anti").select(*every_reminder.columns)}
    return {name: snapshot.laid_out(table, name).distinct() for name, table in repaired.items()}, out


# Standard values ----------------------------------------------------------------

def _standard(column: str) -> Column:
    return unicode_trim(simple_lower(column))


def standardize_stored_values(tasks: DataFrame, tags: DataFrame, task_tags: DataFrame) -> tuple[dict, DataFrame]:
    """Tables with today's spelling of statuses, priorities and tag names, and every value that changed.

    Unknown statuses and priorities stay.  Tags of one owner that then share a
    name become one, as in :func:`repair_store`; links of a removed deleted
    tag go with it.
    """
    status, priority = F.replace(_standard("status"), F.lit("-"), F.lit("_")), _standard("priority")
    new = {"status": F.when(status.isin(TASK_STATUSES), status).otherwise(F.col("status")),
           "priority": F.when(priority.isin(TASK_PRIORITIES), priority).otherwise(F.col("priority"))}
    named = tags.withColumn("name", _standard("name"))
    clashing = cut_lineage(_clashing_tags(named.select("id", "user_id", "name", "created_at", "deleted_at").distinct()))

    def changes(table: DataFrame, name: str, column: str, value: Column) -> DataFrame:
        return table.where(F.col(column) != value).select(
            F.lit(name).alias("table_name"), "id", F.lit(column).alias("column_name"), F.col(column).alias("old_value"),
            value.alias("new_value")).distinct()

    out = _union([
        *[changes(tasks, "tasks", c, v) for c, v in new.items()],
        changes(tags.join(clashing, "id", "left_anti"), "tags", "name", _standard("name")),
        clashing.select(F.lit("tags").alias("table_name"), "id", F.lit("id").alias("column_name"),
                        F.col("id").alias("old_value"), F.col("kept").alias("new_value"))])
    return {"tasks": tasks.withColumns(new), "tags": named.join(clashing, "id", "left_anti").select(*tags.columns),
            "task_tags": _pass_links(task_tags.distinct(), clashing).select(*task_tags.columns)}, out


# Purge --------------------------------------------------------------------------

def purge_deleted(store: dict, now=NOW, days: int = RETENTION_DAYS) -> tuple[dict, DataFrame]:
    """Tables without tasks and tags deleted more than ``days`` ago, and the rows removed with them."""
    before = instant(now) - F.make_dt_interval(F.lit(days))
    tasks, tags = (cut_lineage(store[name].where(F.col("deleted_at") < before).select("id").distinct())
                   for name in ("tasks", "tags"))
    of_task, of_tag = tasks.withColumnRenamed("id", "task_id"), tags.withColumnRenamed("id", "tag_id")
    links, reminders = store["task_tags"], store["reminders"]
    gone_links = links.join(of_task, "task_id", "left_semi").select("task_id", "tag_id").unionByName(
        links.join(of_tag, "tag_id", "left_semi").select("task_id", "tag_id")).distinct()
    gone_reminders = reminders.join(of_task, "task_id", "left_semi").select("id").distinct()
    out = _union([_rows(tasks, "tasks"), _rows(tags, "tags"), _rows(gone_links, "task_tags"), _rows(gone_reminders, "reminders")])
    return {
        "tasks": store["tasks"].join(tasks, "id", "left_anti"), "tags": store["tags"].join(tags, "id", "left_anti"),
        "task_tags": links.join(of_task, "task_id", "left_anti").join(of_tag, "tag_id", "left_anti").select(*links.columns),
        "reminders": reminders.join(of_task, "task_id", "left_anti").select(*reminders.columns)}, out
