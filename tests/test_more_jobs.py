"""Brute-force checks of the remaining jobs on the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tasklake.operators import mutations as m
from tasklake.operators import reminders as rem
from tasklake.operators import validation
from tasklake.plans import jobs
from tasklake.sources.tables import read_table, read_tables
from tests import sequential_model as model

NOW = "2026-07-01T00:00:00Z"


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    names = ["api_requests", "users", "tasks", "tags", "task_tags", "reminders", "send_results"]
    dfs = read_tables(spark, folder, names)
    return dfs, {k: [r.asDict() for r in v.collect()] for k, v in dfs.items()}


def calls(rows, *kinds):
    return [r for k in kinds for r in model.calls(rows["api_requests"], k)]


def test_insert_tasks_outcomes(rows):
    dfs, r = rows
    _, out = m.insert_tasks(dfs["api_requests"], dfs["users"], dfs["tasks"])
    users = {u["id"] for u in r["users"]}
    want = {}
    for c in calls(r, "insert_task"):
        if c["user_id"] is None or c["user_id"] not in users:
            want[c["seq"]] = "unknown_user"
        elif (model.blank(c["title"]) or model.blank(c["description"]) or c["due_at"] is None
              or (c["priority"] is not None and c["priority"] not in ("low", "medium", "high"))
              or c["due_at"] < c["received_at"]):
            want[c["seq"]] = "invalid"
        else:
            want[c["seq"]] = "ok"
    got = {x.seq: (x.outcome, x.status, x.priority) for x in out.collect()}
    assert {k: v[0] for k, v in got.items()} == want
    for seq, (outcome, status, priority) in got.items():
        if outcome == "ok":
            sent = next(c for c in calls(r, "insert_task") if c["seq"] == seq)
            assert status == "todo" and priority == (sent["priority"] or "medium")


def test_cascade_removes_reminders_of_all_deleted_tasks(rows):
    dfs, r = rows
    _, removed = m.cascade_reminders(dfs["api_requests"], dfs["users"], dfs["tasks"],
                                     dfs["reminders"])
    deleted = set()
    for kind in ("delete_task", "delete_tasks", "delete_all_tasks"):
        deleted |= model.delete_tasks_all_kinds(r["api_requests"], r["users"], r["tasks"], kind)[1]
    want = {x["id"] for x in r["reminders"] if x["task_id"] in deleted}
    assert {x.reminder_id for x in removed.collect()} == want


def test_id_lists_and_tag_names(rows):
    dfs, r = rows
    got = {x.seq: (x.valid, x.id_list) for x in validation.normalize_id_lists(dfs["api_requests"]).collect()}
    for c in calls(r, "delete_tasks", "get_tasks_tags"):
        items = None if model.blank(c["ids"]) else [model.uuid(model.trim(x)) for x in c["ids"].split(",")]
        ok = items is not None and all(x is not None for x in items)
        assert got[c["seq"]] == (ok, list(dict.fromkeys(items)) if ok else None)
    names = {x.seq: x.name_normalized for x in validation.normalize_tag_names(dfs["api_requests"]).collect()}
    for c in calls(r, "insert_tag", "patch_tag"):
        if c["name"] is not None:
            assert names[c["seq"]] == model.trim(model.lower(c["name"]))


def test_validate_records_made_up_cases(spark):
    from tests.helpers import api, ts
    # Made-up write calls, each breaking known rules.
    reqs = api(spark, [
        {"seq": 1, "received_at": ts(NOW), "kind": "insert_user", "username": "", "email": "a b@x",
         "password": "p" * 300},
        {"seq": 2, "received_at": ts(NOW), "kind": "insert_task", "title": "t", "description": "",
         "priority": "HIGH"},
        {"seq": 3, "received_at": ts(NOW), "kind": "insert_reminder", "task_id": "nope",
         "type": "later"},
        {"seq": 4, "received_at": ts(NOW), "kind": "patch_tag", "color": "c" * 51},
        {"seq": 5, "received_at": ts(NOW), "kind": "patch_reminder", "type": ""},
    ])
    got = {x.seq: (x.valid, list(x.broken)) for x in validation.validate_records(reqs).collect()}
    assert got == {
        1: (False, ["email_format", "password_too_long", "username_required"]),
        2: (False, ["description_required", "due_at_required", "priority_domain"]),
        3: (False, ["remind_at_required", "task_id_format", "type_domain"]),
        4: (False, ["color_too_long"]),
        5: (True, []),
    }


def test_delivery_lag_quantiles_within_tolerance(rows):
    dfs, r = rows
    got = {x.type: x for x in rem.delivery_lag_quantiles(dfs["reminders"]).collect()}
    lags = {}
    for x in r["reminders"]:
        if x["status"] == "sent" and x["sent_at"] is not None:
            lags.setdefault(x["type"], []).append((x["sent_at"] - x["remind_at"]).total_seconds())
    assert set(got) == set(lags)
    for t, values in lags.items():
        values.sort()
        n = len(values)
        assert got[t].sent == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            lo = values[max(0, math.floor(rank - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(rank + 0.01 * n) - 1)]
            assert lo - 1e-6 <= getattr(got[t], col) <= hi + 1e-6


def test_deliver_due_sends_every_claimable_reminder(spark, folder):
    due = {x.id: x for x in jobs.due_reminders(spark, folder).collect()}
    log = {x.id: x.log_line for x in jobs.delivery_log(spark, folder).collect()}
    out = {x.id: x for x in jobs.deliver_due(spark, folder).collect()}
    assert set(out) == set(due)
    for rid, x in out.items():
        assert x.status == "sent" and x.attempts == due[rid].attempts + 1
        assert x.log_line == log[rid]


def test_snapshot_and_table_writes_round_trip(spark, folder):
    report = {x.table_name: x for x in jobs.load_store_snapshot(spark, folder).collect()}
    for name in ("users", "tasks", "tags", "task_tags", "reminders"):
        df = read_table(spark, folder, name)
        assert report[name].rows_read == df.count()
        assert report[name].rows_written == df.distinct().count()
    target = tempfile.mkdtemp(prefix="tables-") + "/store"
    written = {x.table_name: x.rows_written for x in jobs.write_tables(spark, folder, target).collect()}
    for name in ("users", "tasks", "tags", "task_tags", "reminders"):
        a = read_table(spark, folder, name)
        b = read_table(spark, target, name)
        assert written[name] == a.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _pairs(query):
    """Decoded key/value pairs in order; pairs with a bad percent escape or ';' are skipped."""
    import re
    from urllib.parse import unquote_plus
    out = []
    for seg in query.split("&"):
        if seg == "" or ";" in seg:
            continue
        k, _, v = seg.partition("=")
        if re.search(r"%(?![0-9a-fA-F]{2})", k + v):
            continue
        out.append((unquote_plus(k), unquote_plus(v)))
    return out


def _first(pairs, key):
    return next((v for k, v in pairs if k == key), None)


def test_migration_fails_on_blocking_rows_unless_asked(spark, folder):
    from tasklake.operators.legacy import BlockingRows
    assert jobs.report_migration(spark, folder).where("blocking_rows > 0").count() > 0
    with pytest.raises(BlockingRows):
        jobs.migrate_legacy_data(spark, folder)


def test_link_owners_fail_on_unresolved_links_unless_asked(spark, tmp_path):
    from tasklake.operators.legacy import BlockingRows
    from tests.helpers import links, tags, tasks, ts, uid
    made = {"tasks": tasks(spark, [{"id": uid(1), "user_id": uid(2), "title": "t", "description": "d"}]),
            "tags": tags(spark, [{"id": uid(3), "user_id": uid(4), "name": "n", "color": "c"}]),
            "task_tags": links(spark, [{"task_id": uid(1), "tag_id": uid(3), "created_at": ts("2026-01-01T00:00:00Z")}])}
    for name, table in made.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(BlockingRows):
        jobs.backfill_link_owner(spark, str(tmp_path))
    assert [r["user_id"] for r in jobs.report_link_owners(spark, str(tmp_path)).collect()] == [None]
