"""Plan shapes: no pair-producing joins and no row-at-a-time Python in batch jobs."""

from __future__ import annotations

import pytest

from tasklake.plans import jobs

READ_JOBS = [
    "live_tasks", "search_tasks", "filter_status", "filter_priority", "filter_time_ranges",
    "lookup_tasks", "lookup_tags", "list_tags", "lookup_users", "lookup_users_by_email",
    "lookup_reminders", "reminders_for_tasks", "tags_for_tasks", "tasks_for_tags",
    "group_tags_by_task", "select_by_id_set", "resolve_owners", "sendable_reminders",
    "scan_tables", "list_tasks", "page_per_user", "keyset_page", "normalize_saved_filters",
    "resolve_cursors", "list_task_pages", "page_metadata", "match_saved_filters",
    "tasks_with_tag_lists", "normalize_tag_names", "normalize_enums", "normalize_time_bounds",
    "normalize_id_lists", "validate_records", "reject_past_times", "assign_row_defaults",
    "check_tag_sets", "diff_tag_sets", "due_reminders", "oldest_due", "delivery_lag_quantiles",
    "duplicate_reminder_slots", "audit_keys", "audit_ownership", "audit_integrity",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_pair_joins_or_row_python(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_request_reads_are_pruned(spark, small):
    plan = jobs.lookup_users(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "api_requests" in line and "ReadSchema" in line]
    assert scan and "password" not in scan[0] and "tag_ids" not in scan[0]
