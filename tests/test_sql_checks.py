"""Jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tasklake.plans import jobs, sql_checks

CHECKED = {
    "live_tasks": sql_checks.LIVE_TASKS_SQL,
    "search_tasks": sql_checks.SEARCH_TASKS_SQL,
    "filter_status": sql_checks.FILTER_STATUS_SQL,
    "filter_priority": sql_checks.FILTER_PRIORITY_SQL,
    "filter_time_ranges": sql_checks.FILTER_TIME_RANGES_SQL,
    "list_tasks": sql_checks.LIST_TASKS_SQL,
    "page_per_user": sql_checks.PAGE_PER_USER_SQL,
    "keyset_page": sql_checks.KEYSET_PAGE_SQL,
    "due_reminders": sql_checks.DUE_REMINDERS_SQL,
    "oldest_due": sql_checks.OLDEST_DUE_SQL,
    "delivery_log": sql_checks.DELIVERY_LOG_SQL,
    "duplicate_reminder_slots": sql_checks.DUPLICATE_REMINDER_SLOTS_SQL,
    "resolve_owners": sql_checks.RESOLVE_OWNERS_SQL,
    "lookup_users_by_email": sql_checks.LOOKUP_USERS_BY_EMAIL_SQL,
    "sendable_reminders": sql_checks.SENDABLE_REMINDERS_SQL,
    "scan_tables": sql_checks.SCAN_TABLES_SQL,
    "audit_integrity": sql_checks.AUDIT_INTEGRITY_SQL,
    "upgrade_legacy_tables": sql_checks.UPGRADE_LEGACY_TABLES_SQL,
    "upgrade_legacy_users": sql_checks.UPGRADE_LEGACY_USERS_SQL,
    "backfill_due_at": sql_checks.BACKFILL_DUE_AT_SQL,
    "report_link_owners": sql_checks.BACKFILL_LINK_OWNER_SQL,
    "lookup_users": sql_checks.LOOKUP_USERS_SQL,
    "lookup_tasks": sql_checks.LOOKUP_TASKS_SQL,
    "lookup_tags": sql_checks.LOOKUP_TAGS_SQL,
    "lookup_reminders": sql_checks.LOOKUP_REMINDERS_SQL,
    "reminders_for_tasks": sql_checks.REMINDERS_FOR_TASKS_SQL,
    "select_by_id_set": sql_checks.SELECT_BY_ID_SET_SQL,
    "reject_past_times": sql_checks.REJECT_PAST_TIMES_SQL,
    "claim_due": sql_checks.CLAIM_DUE_SQL,
    "mark_sent": sql_checks.MARK_SENT_SQL,
    "mark_failed": sql_checks.MARK_FAILED_SQL,
    "check_tag_sets": sql_checks.CHECK_TAG_SETS_SQL,
    "tasks_for_tags": sql_checks.TASKS_FOR_TAGS_SQL,
    "tags_for_tasks": sql_checks.TAGS_FOR_TASKS_SQL,
    "audit_ownership": sql_checks.AUDIT_OWNERSHIP_SQL,
    "daily_task_backlog": sql_checks.DAILY_TASK_BACKLOG_SQL,
    "deliver_with_sender": sql_checks.DELIVER_WITH_SENDER_SQL,
}


def normalize(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def canon(rows):
    rows = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_equals_reference_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck.execute(CHECKED[name]).fetchall()
    assert canon(got) == canon(want)
