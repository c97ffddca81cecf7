"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``.  Jobs that change tables write the new versions to a
fresh location under the session's output root (see :mod:`tasklake.session`),
publish it, and return their result read back from the written files, so
the returned frame never re-runs the job.  Fixed parameters (the extract's
``now``, list limits, search terms) are keyword arguments with the values the
batch runs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake import schemas
from tasklake.operators import (delivery, legacy, lookups, mutations, paging, quality,
                                reminders as rem, requests, tags, tasks as tk, validation)
from tasklake.session import new_location
from tasklake.sources import json_io, snapshot
from tasklake.sources.tables import read_store, read_table, read_tables

NOW = "2026-07-01T00:00:00Z"


def _t(spark, folder, *names):
    got = read_tables(spark, folder, names)
    return got[names[0]] if len(names) == 1 else [got[n] for n in names]


def persist_result(spark: SparkSession, job: str, tables: dict, result: DataFrame,
             extra: dict | None = None, in_ranges: bool = False) -> DataFrame:
    """Write ``result`` and the changed tables to a new location; read the result back."""
    loc = new_location(spark, job)
    result_path = f"{loc}/result"
    result.write.mode("errorifexists").parquet(result_path)
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{loc}/{name}")
    snapshot.write_store(spark, tables, loc, in_ranges=in_ranges)
    return spark.read.parquet(result_path)


# Scans, sources and sinks ----------------------------------------------------

def scan_tables(spark, folder):
    return snapshot.scan_tables(read_store(spark, folder))


def load_store_snapshot(spark, folder, target: str | None = None):
    return snapshot.load_store_snapshot(spark, folder, target or new_location(spark, "snapshot"))


def write_tables(spark, folder, target: str | None = None):
    return snapshot.write_tables(spark, read_store(spark, folder),
                                 target or new_location(spark, "tables"))


def ingest_json(spark, folder):
    judged = json_io.ingest_json(read_table(spark, folder, "request_bodies"))
    loc = new_location(spark, "ingest_json")
    judged.write.parquet(f"{loc}/judged")
    back = spark.read.parquet(f"{loc}/judged")
    accepted, rejects = json_io.ingest_outputs(back)
    accepted.write.parquet(f"{loc}/accepted")
    rejects.write.parquet(f"{loc}/quarantine")
    return back.drop("body")


def _lines(spark, job, df, text_col="line"):
    loc = new_location(spark, job)
    df.write.parquet(f"{loc}/rows")
    back = spark.read.parquet(f"{loc}/rows")
    back.select(text_col).write.text(f"{loc}/jsonl")
    return back


def export_json(spark, folder):
    return _lines(spark, "export_json", json_io.export_json(_t(spark, folder, "tasks")))


def export_reminders_json(spark, folder):
    return _lines(spark, "export_reminders_json",
                  json_io.export_reminders_json(_t(spark, folder, "reminders")))


def export_task_pages_json(spark, folder):
    lq, t = _t(spark, folder, "list_queries", "tasks")
    filters = paging.resolved_filters(lq, t)
    pages = paging.list_task_pages(lq, t, filters=filters)
    return _lines(spark, "export_task_pages_json",
                  json_io.export_task_pages_json(pages, filters, t), "body")


# Filters, lookups and joins ---------------------------------------------------

def live_tasks(spark, folder):
    return tk.live_tasks(_t(spark, folder, "tasks"))


def search_tasks(spark, folder, term: str = " Pay_r%t "):
    return tk.search_tasks(_t(spark, folder, "tasks"), term)


def filter_status(spark, folder, status: str = "in_progress"):
    return tk.filter_status(_t(spark, folder, "tasks"), status)


def filter_priority(spark, folder, priority: str = "high"):
    return tk.filter_priority(_t(spark, folder, "tasks"), priority)


def filter_time_ranges(spark, folder, created_from="2026-01-01T00:00:00Z",
                       created_before="2026-04-01T00:00:00Z", due_from=None,
                       due_before="2026-07-01T00:00:00Z", completed_from="2026-02-01T00:00:00Z",
                       completed_before=None):
    return tk.filter_time_ranges(_t(spark, folder, "tasks"), created_from, created_before,
                                 due_from, due_before, completed_from, completed_before)


def lookup_tasks(spark, folder):
    return lookups.lookup_tasks(*_t(spark, folder, "api_requests", "users", "tasks"))


def lookup_tags(spark, folder):
    return lookups.lookup_tags(*_t(spark, folder, "api_requests", "users", "tags"))


def list_tags(spark, folder):
    return lookups.list_tags(*_t(spark, folder, "api_requests", "users", "tags"))


def lookup_users(spark, folder):
    return lookups.lookup_users(*_t(spark, folder, "api_requests", "users"))


def lookup_users_by_email(spark, folder):
    return lookups.lookup_users_by_email(*_t(spark, folder, "legacy_users", "users"))


def lookup_reminders(spark, folder):
    return lookups.lookup_reminders(*_t(spark, folder, "api_requests", "users", "reminders",
                                        "tasks"))


def reminders_for_tasks(spark, folder):
    return lookups.reminders_for_tasks(*_t(spark, folder, "api_requests", "users", "reminders",
                                           "tasks"))


def select_by_id_set(spark, folder):
    return lookups.select_by_id_set(*_t(spark, folder, "api_requests", "tasks"))


def resolve_owners(spark, folder):
    return requests.resolve_owners(*_t(spark, folder, "api_requests", "users"))


def tags_for_tasks(spark, folder):
    return tags.tags_for_tasks(*_t(spark, folder, "api_requests", "users", "tasks", "tags",
                                   "task_tags"))


def tasks_for_tags(spark, folder):
    return tags.tasks_for_tags(*_t(spark, folder, "api_requests", "users", "tasks", "tags",
                                   "task_tags"))


def group_tags_by_task(spark, folder):
    return tags.group_tags_by_task(*_t(spark, folder, "tasks", "tags", "task_tags"))


def check_tag_sets(spark, folder):
    return tags.check_tag_sets(*_t(spark, folder, "api_requests", "users", "tags"))


def diff_tag_sets(spark, folder):
    return tags.diff_tag_sets(*_t(spark, folder, "api_requests", "users", "tasks", "tags",
                                  "task_tags"))


# Paging -----------------------------------------------------------------------

def list_tasks(spark, folder, limit: int = 5, search: str = "quarterly report",
               priority: str = "high", due_from: str = "2026-04-01T00:00:00Z",
               due_before: str = "2026-07-01T00:00:00Z"):
    """The newest high-priority 'quarterly report' tasks due April to June 2026, per user."""
    return paging.list_tasks(_t(spark, folder, "tasks"), limit=limit, search=search,
                             priority=priority, due_from=due_from, due_before=due_before)


def page_per_user(spark, folder, limit: int = 20):
    return paging.page_per_user(_t(spark, folder, "tasks"), limit)


def keyset_page(spark, folder, page_size: int = 20):
    return paging.keyset_page(_t(spark, folder, "tasks"), page_size)


def normalize_saved_filters(spark, folder):
    return paging.normalize_saved_filters(_t(spark, folder, "list_queries"))


def resolve_cursors(spark, folder):
    return paging.resolve_cursors(*_t(spark, folder, "list_queries", "tasks"))


def list_task_pages(spark, folder):
    return paging.list_task_pages(*_t(spark, folder, "list_queries", "tasks"))


def page_metadata(spark, folder):
    return paging.page_metadata(*_t(spark, folder, "list_queries", "tasks"))


def match_saved_filters(spark, folder):
    return paging.match_saved_filters(*_t(spark, folder, "list_queries", "tasks"))


def tasks_with_tag_lists(spark, folder):
    lq, t, g, tt = _t(spark, folder, "list_queries", "tasks", "tags", "task_tags")
    return tags.tasks_with_tag_lists(paging.list_task_pages(lq, t), t, g, tt)


# Cleaning and validation ---------------------------------------------------------

def normalize_tag_names(spark, folder):
    return validation.normalize_tag_names(_t(spark, folder, "api_requests"))


def normalize_enums(spark, folder):
    return validation.normalize_enums(_t(spark, folder, "list_queries"))


def normalize_time_bounds(spark, folder):
    return validation.normalize_time_bounds(_t(spark, folder, "list_queries"))


def normalize_id_lists(spark, folder):
    return validation.normalize_id_lists(_t(spark, folder, "api_requests"))


def validate_records(spark, folder):
    return validation.validate_records(_t(spark, folder, "api_requests"))


def reject_past_times(spark, folder):
    return validation.reject_past_times(_t(spark, folder, "api_requests"))


def assign_row_defaults(spark, folder):
    api, users, t, g, r = _t(spark, folder, "api_requests", "users", "tasks", "tags", "reminders")
    return validation.assign_row_defaults(api, {"users": users, "tasks": t, "tags": g,
                                                "reminders": r})


# Reminders and delivery ------------------------------------------------------------

def due_reminders(spark, folder, now=NOW):
    r, t = _t(spark, folder, "reminders", "tasks")
    return rem.due_reminders(r, t, now).select("id", "user_id", "status", "remind_at", "attempts")


def oldest_due(spark, folder, now=NOW, k: int = rem.CLAIM_LIMIT):
    return rem.oldest_due(*_t(spark, folder, "reminders", "tasks"), now=now, k=k)


def claim_due(spark, folder, now=NOW, limit: int = rem.CLAIM_LIMIT):
    r, t = _t(spark, folder, "reminders", "tasks")
    table, claimed = rem.claim_due(r, t, now, limit)
    return persist_result(spark, "claim_due", {"reminders": table}, claimed)


def mark_sent(spark, folder):
    table, out = rem.mark_sent(*_t(spark, folder, "send_results", "reminders"))
    return persist_result(spark, "mark_sent", {"reminders": table}, out)


def mark_failed(spark, folder):
    table, out = rem.mark_failed(*_t(spark, folder, "send_results", "reminders"))
    return persist_result(spark, "mark_failed", {"reminders": table}, out)


def sendable_reminders(spark, folder):
    return rem.sendable_reminders(*_t(spark, folder, "send_results", "reminders", "tasks"))


def duplicate_reminder_slots(spark, folder):
    return rem.duplicate_reminder_slots(_t(spark, folder, "reminders"))


def delivery_lag_quantiles(spark, folder):
    return rem.delivery_lag_quantiles(_t(spark, folder, "reminders"))


def send_with(spark, folder, sender=None, now=NOW):
    """Every claimable reminder passed to ``sender`` (the default log sender if None).

    The outcomes are written once and read back, so reading the result again
    sends nothing again.
    """
    r, t = _t(spark, folder, "reminders", "tasks")
    loc = new_location(spark, "send_with")
    delivery.send_with(r, t, sender or delivery.default_sender(), now).write.parquet(loc)
    return spark.read.parquet(loc)


def delivery_log(spark, folder, now=NOW):
    r, t = _t(spark, folder, "reminders", "tasks")
    lines = delivery.delivery_log(r, t, now)
    loc = new_location(spark, "delivery_log")
    lines.write.parquet(f"{loc}/rows")
    back = spark.read.parquet(f"{loc}/rows")
    back.select("log_line").write.text(f"{loc}/log")
    return back


def _claim_round(spark, folder, loc, now):
    """Claim every due reminder and re-check it: (table after the claims, rows to send).

    The claimed table and the claimed ids are written first; the re-check and
    the send read them back, so the send runs once per claimed row.
    """
    r, t = _t(spark, folder, "reminders", "tasks")
    table, claimed = rem.claim_due(r, t, now, limit=None)
    table.write.parquet(f"{loc}/claimed_table")
    claimed.select("id").write.parquet(f"{loc}/claimed_ids")
    claimed_table = spark.read.schema(schemas.REMINDERS).parquet(f"{loc}/claimed_table")
    ids = spark.read.parquet(f"{loc}/claimed_ids").select(F.col("id").alias("_cid"))
    recheck = claimed_table.join(ids, F.col("id") == F.col("_cid"), "left_semi").where(
        F.col("status") == "processing")
    return claimed_table, lookups._reminders_of_live_tasks(recheck, t)


def deliver_with_sender(spark, folder, sender=None, now=NOW):
    """One delivery round with a sender that may fail; returns the claimed reminders as they are afterwards.

    ``sender`` takes a dict of the reminder's fields and returns an error
    text, or None for success; an exception counts as its message.  Without
    a sender, the round replays what was reported: each reminder ends as its
    first row in send_results says, or well if it has none.
    """
    loc = new_location(spark, "deliver_with_sender")
    claimed_table, sendable = _claim_round(spark, folder, loc, now)
    rows = sendable.select(*delivery.SENDER_FIELDS).dropDuplicates(["id"])
    if sender is None:
        reported = _t(spark, folder, "send_results").groupBy(F.col("reminder_id").alias("_rid")).agg(
            F.min_by("error", F.struct("reported_at", "result_id")).alias("reported_error"))
        rows = rows.join(reported, F.col("id") == F.col("_rid"), "left").drop("_rid")
        sender = delivery.replaying_sender()
    delivery.pass_to(sender, rows).write.parquet(f"{loc}/deliveries")
    deliveries = spark.read.parquet(f"{loc}/deliveries")
    snapshot.write_store(spark, {"reminders": delivery.record_outcomes(claimed_table, deliveries, now)}, loc)
    final = read_table(spark, loc, "reminders")
    return final.join(deliveries.select("id"), "id", "left_semi").select(
        "id", "status", "attempts", "last_attempt_error", "sent_at").distinct()


def deliver_due(spark, folder, now=NOW):
    """One delivery round: claim, re-check, send through the log sender, record."""
    loc = new_location(spark, "deliver_due")
    claimed_table, sendable = _claim_round(spark, folder, loc, now)
    sent = sendable.select("id", "attempts", delivery.log_line().alias("log_line"),
                           F.lit(None).cast("string").alias("error"))
    sent.write.parquet(f"{loc}/deliveries")
    deliveries = spark.read.parquet(f"{loc}/deliveries")
    deliveries.select("log_line").write.text(f"{loc}/log")
    final = delivery.record_sent(claimed_table, deliveries, now)
    snapshot.write_store(spark, {"reminders": final}, loc)
    n = rem.instant(now)
    return deliveries.select("id", "attempts", F.lit("sent").alias("status"),
                             n.alias("sent_at"), "log_line")


def daily_task_backlog(spark, folder):
    """Day by day: tasks created, completed and deleted, and the open and overdue backlog."""
    return tk.daily_backlog(_t(spark, folder, "tasks"))


# Audits and migrations ---------------------------------------------------------------

def audit_keys(spark, folder):
    return quality.audit_keys(read_store(spark, folder))


def audit_ownership(spark, folder):
    return quality.audit_ownership(read_store(spark, folder))


def audit_integrity(spark, folder):
    return quality.audit_integrity(read_store(spark, folder))


def upgrade_legacy_tables(spark, folder):
    out = legacy.upgrade_legacy_tables(_t(spark, folder, "legacy_items"))
    return persist_result(spark, "upgrade_legacy_tables", {"tasks": out}, out)


def upgrade_legacy_users(spark, folder):
    out = legacy.upgrade_legacy_users(_t(spark, folder, "legacy_users"))
    return persist_result(spark, "upgrade_legacy_users", {"users": out}, out)


def backfill_due_at(spark, folder, now=NOW):
    t = _t(spark, folder, "tasks")
    return persist_result(spark, "backfill_due_at", {"tasks": legacy.backfill_due_at(t, now)},
                    legacy.backfilled_due_dates(t, now))


def backfill_link_owner(spark, folder, strict: bool = True):
    """Fill link owners; unless ``strict`` is off, fail after writing if links stay ownerless."""
    tt, t, g = _t(spark, folder, "task_tags", "tasks", "tags")
    filled = legacy.backfill_link_owner(tt, t, g)
    report = legacy.link_owner_report(filled)
    result = persist_result(spark, "backfill_link_owner", {"task_tags": filled.drop("_was_null")}, report)
    if strict:
        unresolved = result.where(F.col("user_id").isNull()).count()
        if unresolved:
            raise legacy.BlockingRows(f"{unresolved} links have no resolvable owner")
    return result


def report_link_owners(spark, folder):
    """Fill link owners and return those links, also when some stay ownerless."""
    return backfill_link_owner(spark, folder, strict=False)


def migrate_legacy_data(spark, folder, now=NOW, strict: bool = True):
    """Upgrade legacy extracts, backfill, and report what blocks the next constraints.

    Unless ``strict`` is off, the job fails after writing the tables and the
    report when any blocking count (other than null_due_at) is positive.
    """
    items, lusers, t, g, tt, r = _t(spark, folder, "legacy_items", "legacy_users", "tasks",
                                    "tags", "task_tags", "reminders")
    upgraded = legacy.backfill_due_at(legacy.upgrade_legacy_tables(items), now)
    users = legacy.upgrade_legacy_users(lusers)
    links = legacy.backfill_link_owner(tt, t, g)
    report = legacy.migration_checks(upgraded, links, r, g)
    result = persist_result(spark, "migrate_legacy_data",
                      {"tasks": upgraded, "users": users, "task_tags": links.drop("_was_null")},
                      report)
    if strict:
        legacy.raise_if_blocking(result.collect())
    return result


def report_migration(spark, folder):
    """Upgrade and backfill, and return the blocking counts, also when some are positive."""
    return migrate_legacy_data(spark, folder, strict=False)


# Mutations -----------------------------------------------------------------------------

def _mutation(spark, job, result):
    tables, out = result
    return persist_result(spark, job, tables, out)


def insert_users(spark, folder):
    return _mutation(spark, "insert_users",
                     mutations.insert_users(*_t(spark, folder, "api_requests", "users")))


def update_users(spark, folder):
    return _mutation(spark, "update_users",
                     mutations.update_users(*_t(spark, folder, "api_requests", "users")))


def delete_users(spark, folder):
    return _mutation(spark, "delete_users", mutations.delete_users(
        _t(spark, folder, "api_requests"), read_store(spark, folder)))


def insert_tasks(spark, folder):
    return _mutation(spark, "insert_tasks", mutations.insert_tasks(
        *_t(spark, folder, "api_requests", "users", "tasks")))


def patch_tasks(spark, folder):
    return _mutation(spark, "patch_tasks", mutations.patch_tasks(
        *_t(spark, folder, "api_requests", "users", "tasks")))


def delete_task(spark, folder):
    return _mutation(spark, "delete_task", mutations.delete_task(
        *_t(spark, folder, "api_requests", "users", "tasks", "reminders")))


def delete_tasks_by_ids(spark, folder):
    return _mutation(spark, "delete_tasks_by_ids", mutations.delete_tasks_by_ids(
        *_t(spark, folder, "api_requests", "users", "tasks", "reminders")))


def delete_tasks_by_owner(spark, folder):
    return _mutation(spark, "delete_tasks_by_owner", mutations.delete_tasks_by_owner(
        *_t(spark, folder, "api_requests", "users", "tasks", "reminders")))


def cascade_reminders(spark, folder):
    return _mutation(spark, "cascade_reminders", mutations.cascade_reminders(
        *_t(spark, folder, "api_requests", "users", "tasks", "reminders")))


def insert_tags(spark, folder):
    return _mutation(spark, "insert_tags", mutations.insert_tags(
        *_t(spark, folder, "api_requests", "users", "tags")))


def patch_tags(spark, folder):
    return _mutation(spark, "patch_tags", mutations.patch_tags(
        *_t(spark, folder, "api_requests", "users", "tags")))


def delete_tags(spark, folder):
    return _mutation(spark, "delete_tags", mutations.delete_tags(
        *_t(spark, folder, "api_requests", "users", "tags")))


def attach_tags(spark, folder):
    return _mutation(spark, "attach_tags", mutations.attach_tags(
        *_t(spark, folder, "api_requests", "users", "tasks", "tags", "task_tags")))


def detach_tags(spark, folder):
    return _mutation(spark, "detach_tags", mutations.detach_tags(
        *_t(spark, folder, "api_requests", "users", "tasks", "tags", "task_tags")))


def replace_task_tags(spark, folder):
    return _mutation(spark, "replace_task_tags", mutations.replace_task_tags(
        *_t(spark, folder, "api_requests", "users", "tasks", "tags", "task_tags")))


def insert_reminders(spark, folder):
    return _mutation(spark, "insert_reminders", mutations.insert_reminders(
        *_t(spark, folder, "api_requests", "users", "tasks", "reminders")))


def patch_reminders(spark, folder):
    return _mutation(spark, "patch_reminders", mutations.patch_reminders(
        *_t(spark, folder, "api_requests", "users", "tasks", "reminders")))


def delete_reminders(spark, folder):
    return _mutation(spark, "delete_reminders", mutations.delete_reminders(
        *_t(spark, folder, "api_requests", "users", "reminders")))


def cancel_reminders(spark, folder):
    return _mutation(spark, "cancel_reminders", mutations.cancel_reminders(
        *_t(spark, folder, "api_requests", "users", "reminders")))


def apply_change_requests(spark, folder):
    from tasklake.plans.changes import apply_changes
    api = _t(spark, folder, "api_requests")
    store = read_store(spark, folder)
    tables, outcomes = apply_changes(api, store)
    return persist_result(spark, "apply_change_requests", tables, outcomes)


def classify_outcomes(spark, folder):
    from tasklake.plans.changes import classify
    return classify(_t(spark, folder, "api_requests"), read_store(spark, folder))
