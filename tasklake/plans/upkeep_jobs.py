"""Upkeep, planning and import jobs over a folder of tables.

Like :mod:`tasklake.plans.jobs`, each takes ``(spark, folder)``, writes the
tables it changes to a new location and returns its result from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake import schemas
from tasklake.operators import mutations, reports, upkeep
from tasklake.plans.jobs import NOW, persist_result
from tasklake.session import cut_lineage
from tasklake.sources import json_io
from tasklake.sources.tables import read_store, read_tables

#: Calls whose bodies name everything that the call needs.
CREATES = ["insert_user", "insert_task", "insert_tag", "insert_reminder"]


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    found = read_tables(spark, folder, names)
    return [found[name] for name in names]


def repair_store(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Write tables that meet every key and ownership rule; return the rows moved to quarantine, with the reason."""
    store = read_store(spark, folder)
    tables, out = upkeep.repair_store(store, now)
    out = cut_lineage(out)  # read once for each table
    kept = {}
    for name, table in store.items():
        key = ["task_id", "tag_id"] if name == "task_tags" else ["id"]
        keyed = table.withColumn("row_key", F.concat_ws("|", *key))
        taken = cut_lineage(out.where(F.col("table_name") == name).drop("table_name"))
        kept[f"quarantine/{name}"] = keyed.join(taken, "row_key").distinct().drop("row_key")
    return persist_result(spark, "repair_store", tables, out, kept, in_ranges=True)


def standardize_stored_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write tasks, tags and links with today's spellings; return every changed value."""
    return persist_result(spark, "standardize_stored_values",
                          *upkeep.standardize_stored_values(*_tables(spark, folder, "tasks", "tags", "task_tags")))


def purge_deleted(spark: SparkSession, folder: str, now=NOW, days: int = upkeep.RETENTION_DAYS) -> DataFrame:
    """Write tables without what was deleted over ``days`` ago; return the removed rows."""
    return persist_result(spark, "purge_deleted", *upkeep.purge_deleted(read_store(spark, folder), now, days))


def user_activity_summary(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Task and reminder counts of every user."""
    return reports.user_activity_summary(*_tables(spark, folder, "users", "tasks", "reminders"), now)


def completion_curve(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """The share of tasks still open at each age, per priority."""
    return reports.completion_curve(*_tables(spark, folder, "tasks"), now)


def forecast_deliveries(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """The round in which each waiting reminder will be claimed."""
    return reports.forecast_deliveries(*_tables(spark, folder, "reminders", "tasks"), now)


def schedule_task_reminders(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Write the reminders table with a due-time reminder for every open task; return the added ones."""
    return persist_result(spark, "schedule_task_reminders",
                          *reports.schedule_task_reminders(*_tables(spark, folder, "users", "tasks", "reminders"), now))


def import_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Insert what raw create bodies ask for; return one outcome per body.

    A body is a request numbered by its ``body_id``.  The four kinds cannot
    affect each other, because a body only names rows that were there before:
    ids of new rows are not known to it.
    """
    bodies, users, tasks, tags, reminders = _tables(spark, folder, "request_bodies", "users", "tasks", "tags", "reminders")
    bodies = bodies.where(F.col("kind").isin(CREATES)).dropDuplicates(["body_id"])
    judged = json_io.ingest_json(bodies).drop("kind").join(bodies.select("body_id", "kind", "user_id", "received_at"), "body_id")
    loc = persist_result(spark, "parsed_bodies", {}, judged)
    known = {"seq": F.col("body_id"), **{c: F.col(c) for c in loc.columns}}
    calls = loc.where("reason IS NULL").select(*[
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.API_REQUESTS])

    results = [mutations.insert_users(calls, users), mutations.insert_tasks(calls, users, tasks),
               mutations.insert_tags(calls, users, tags), mutations.insert_reminders(calls, users, tasks, reminders)]
    tables, outcomes = {}, None
    for changed, out in results:
        tables |= changed
        part = out.select(F.col("seq").alias("body_id"), F.col("outcome").alias("decided"))
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    out = loc.join(outcomes, "body_id", "left").withColumn("outcome", F.coalesce("reason", "decided"))
    return persist_result(spark, "import_request_bodies", tables, out.select("body_id", "kind", "outcome"),
                          {"quarantine": out.where("outcome <> 'ok'").select("body_id", "kind", "body", "outcome")})
