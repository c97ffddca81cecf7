"""Stated answers for small made-up tables."""

from __future__ import annotations

import pytest

from tasklake.operators import lookups, mutations, quality, validation
from tasklake.plans import changes
from tests.helpers import api, links, reminders, rows_by, tags, tasks, ts, uid, users

NOW = ts("2026-07-01T00:00:00Z")


@pytest.fixture(scope="module")
def store(spark):
    return {
        "users": users(spark, [{"id": uid(1), "username": "a", "email": "a@x.org", "password": "p"}]),
        "tasks": tasks(spark, [{"id": uid(5), "user_id": uid(1), "title": "t", "description": "d"},
                               {"id": uid(6), "user_id": uid(1), "title": "t", "description": "d", "deleted_at": NOW}]),
        "tags": tags(spark, [{"id": uid(8), "user_id": uid(1), "name": "x", "color": "red"},
                             {"id": uid(9), "user_id": uid(1), "name": "y", "color": "red", "deleted_at": NOW},
                             {"id": uid(10), "user_id": uid(2), "name": "x", "color": "red"}]),
        "task_tags": links(spark, [{"task_id": uid(5), "tag_id": uid(8), "user_id": uid(1), "created_at": NOW}]),
        "reminders": reminders(spark, [{"id": uid(11), "task_id": uid(5), "user_id": uid(1), "type": "due_now", "status": "pending",
                                        "remind_at": NOW, "attempts": 0, "created_at": NOW, "updated_at": NOW}])}


def _calls(spark, *calls):
    return api(spark, [{"seq": n, "received_at": NOW, "user_id": uid(1)} | dict(call) for n, call in enumerate(calls, 1)])


def test_deleted_tags_keep_links_and_go_once(spark, store):
    calls = _calls(spark, {"kind": "delete_tag", "target_id": uid(8).upper()}, {"kind": "delete_tag", "target_id": uid(8)},
                   {"kind": "delete_tag", "target_id": uid(9)}, {"kind": "delete_tag", "target_id": uid(10)},
                   {"kind": "delete_tag", "target_id": "8"}, {"kind": "delete_tag", "target_id": uid(8), "user_id": uid(7)})
    new, out = mutations.delete_tags(calls, store["users"], store["tags"])
    assert [r["outcome"] for r in sorted(out.collect())] == ["ok", "not_found", "not_found", "not_found", "invalid", "unknown_user"]
    assert list(new) == ["tags"]
    assert {r["id"] for r in new["tags"].where("deleted_at IS NULL").collect()} == {uid(10)}


def test_tag_lists_hold_live_tags_of_the_caller(spark, store):
    out = lookups.list_tags(_calls(spark, {"kind": "list_tags"}, {"kind": "list_tags", "user_id": uid(7)}),
                            store["users"], store["tags"]).collect()
    assert sorted((r["seq"], r["outcome"], r["tag_id"] if "tag_id" in r else r["id"]) for r in out) == [
        (1, "ok", uid(8)), (2, "unknown_user", None)]


def test_every_call_gets_the_outcome_of_its_kind(spark, store):
    stated = [
        ({"kind": "get_task", "target_id": uid(5)}, "ok"), ({"kind": "get_task", "target_id": uid(6)}, "not_found"),
        ({"kind": "insert_tag", "name": "X ", "color": "red"}, "conflict"), ({"kind": "insert_tag", "name": "z", "color": ""}, "invalid"),
        ({"kind": "attach_tag", "task_id": uid(5), "tag_id": uid(8)}, "conflict"),
        ({"kind": "detach_tag", "task_id": uid(5), "tag_id": uid(9)}, "not_found"),
        ({"kind": "cancel_reminder", "target_id": uid(11)}, "ok"), ({"kind": "delete_task", "target_id": uid(5), "user_id": None}, "unknown_user"),
        ({"kind": "get_user", "target_id": uid(1)}, "ok")]
    out = changes.classify(_calls(spark, *[call for call, _ in stated]), store)
    assert {r["seq"]: r["outcome"] for r in out.collect()} == {n: want for n, (_, want) in enumerate(stated, 1)}


def test_new_rows_get_ids_that_no_row_has(spark, store):
    calls = _calls(spark, {"kind": "insert_tag", "name": "n", "color": "c"}, {"kind": "insert_task", "title": "t", "description": "d"},
                   {"kind": "get_user"})
    out = rows_by(validation.assign_row_defaults(calls, {k: v for k, v in store.items() if k != "task_tags"}), "seq")
    assert set(out) == {1, 2}
    ids = [r["new_id"] for r in out.values()]
    assert len({*ids, *(uid(n) for n in range(12))}) == 14
    assert all(r["created_at"] == r["updated_at"] == NOW.replace(tzinfo=None) for r in out.values())


def test_key_audit_names_each_broken_rule_and_counts_copies_once(spark):
    when = ts("2026-01-01T00:00:00.5Z")
    reminder = {"task_id": uid(5), "user_id": uid(1), "type": "due_now", "status": "pending", "remind_at": when, "attempts": 0,
                "created_at": NOW, "updated_at": NOW}
    task = {"id": uid(5), "user_id": uid(1), "title": "t", "description": "d"}
    broken = {
        "users": users(spark, [{"id": uid(n), "username": "a", "email": f"{n}@x.org", "password": "p"} for n in (1, 1, 2)]),
        "tasks": tasks(spark, [task, task, task | {"description": None, "title": "d"}, task | {"id": uid(6), "due_at": NOW}]),
        "tags": tags(spark, [{"id": uid(n), "user_id": uid(1), "name": "x", "color": "c"} for n in (8, 9)]),
        "task_tags": links(spark, [{"task_id": uid(5), "tag_id": uid(8), "user_id": None, "created_at": NOW}] * 2),
        "reminders": reminders(spark, [reminder | {"id": uid(11)}, reminder | {"id": uid(12)}])}
    out = {(r["table_name"], r["rule"], r["key_value"], r["rows"]) for r in quality.audit_keys(broken).collect()}
    assert out == {
        ("users", "username", "a", 2), ("tasks", "id", uid(5), 2), ("tasks", "not_null:due_at", uid(5), 1),
        ("tags", "user_id+name", f"{uid(1)}|x", 2), ("task_tags", "not_null:user_id", f"{uid(5)}|{uid(8)}", 1),
        ("reminders", "task_id+user_id+type+remind_at", f"{uid(5)}|{uid(1)}|due_now|2026-01-01T00:00:00.500000Z", 2)}
