"""Upkeep, reports and imports: plain-Python models over the test tables, laws, and small stated cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tasklake.operators import quality, reports, upkeep
from tasklake.plans import upkeep_jobs
from tasklake.schemas import STORE_TABLES, TASK_PRIORITIES, TASK_STATUSES
from tasklake.sources.tables import read_store
from tests import sequential_model as model
from tests.helpers import links, reminders, tags, tasks, ts, uid, users

NOW = ts("2026-07-01T00:00:00Z").replace(tzinfo=None)


@pytest.fixture(scope="module")
def store(spark, small):
    found = read_store(spark, small)
    return found, {name: list({tuple(r): r.asDict() for r in df.collect()}.values()) for name, df in found.items()}


def _standard(text):
    return model.trim(model.lower(text))


def _order(row):
    created = row.get("created_at")
    return row.get("deleted_at") is not None, created is None, created or dt.datetime.max, row["id"]


def _repaired(rows):
    """What leaves the store, by following the rules row by row."""
    out, ids = set(), {u["id"] for u in rows["users"]}
    left = {}
    for name in ("tasks", "tags"):
        out |= {(name, r["id"], "no_owner") for r in rows[name] if r["user_id"] not in ids}
        left[name] = {r["id"]: r for r in rows[name] if r["user_id"] in ids}
    owner = {name: {r["id"]: r["user_id"] for r in rows[name]} for name in ("tasks", "tags")}
    owned = lambda name, key, user: key in left[name] and left[name][key]["user_id"] == user
    names = defaultdict(list)
    for tag in left["tags"].values():
        names[tag["user_id"], tag["name"]].append(tag)
    dropped = {t["id"]: t for group in names.values() for t in sorted(group, key=_order)[1:]}
    out |= {("tags", t, "name_taken") for t in dropped}
    for link in rows["task_tags"]:
        task, tag, user = link["task_id"], link["tag_id"], link["user_id"]
        if user is None and owner["tasks"].get(task) == owner["tags"].get(tag):
            user = owner["tasks"].get(task)
        if user is None or not owned("tasks", task, user) or not owned("tags", tag, user):
            out.add(("task_tags", f"{task}|{tag}", "no_parent"))
        elif tag in dropped and dropped[tag]["deleted_at"] is not None:
            out.add(("task_tags", f"{task}|{tag}", "name_taken"))
    slots = defaultdict(list)
    for r in rows["reminders"]:
        if owned("tasks", r["task_id"], r["user_id"]):
            slots[r["task_id"], r["user_id"], r["type"], r["remind_at"]].append(r)
        else:
            out.add(("reminders", r["id"], "no_parent"))
    return out | {("reminders", r["id"], "slot_taken") for group in slots.values() for r in sorted(group, key=_order)[1:]}


def test_repaired_store_meets_every_rule(spark, small, store):
    found, rows = store
    tables, out = upkeep.repair_store(found)
    got = [tuple(r) for r in out.collect()]
    assert set(got) == _repaired(rows)
    assert len(got) == len(set(got))
    assert quality.audit_integrity(tables).count() == 0
    assert upkeep.repair_store(tables)[1].count() == 0
    assert upkeep_jobs.repair_store(spark, small).count() == len(got)


def test_repaired_tables_move_their_rows_once_and_drop_repeats(store):
    found, _ = store
    twice = {name: table.unionByName(table) for name, table in found.items()}
    tables, _ = upkeep.repair_store(twice)
    for name in ("tasks", "reminders"):
        plan = tables[name]._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
        assert tables[name].count() == tables[name].distinct().count()


def test_links_of_a_clashing_live_tag_pass_to_the_kept_one(spark):
    at = ts("2026-01-01T00:00:00Z")
    g = tags(spark, [{"id": uid(n), "user_id": uid(1), "name": name, "created_at": ts(f"2026-01-0{n}T00:00:00Z"), "deleted_at": gone}
                     for n, name, gone in ((2, "Home ", None), (3, "home", None), (4, "home", at), (5, "x", None))])
    t = tasks(spark, [{"id": uid(n), "user_id": uid(1), "title": "t", "description": "d", "status": s, "priority": p}
                      for n, s, p in ((7, "In-Progress", " HIGH"), (8, "waiting", None))])
    lk = links(spark, [{"task_id": uid(a), "tag_id": uid(b), "user_id": uid(1), "created_at": at}
                       for a, b in ((7, 2), (7, 3), (8, 3), (8, 4), (8, 5))])
    tables, out = upkeep.standardize_stored_values(t, g, lk)
    assert {tuple(r) for r in out.collect()} == {
        ("tasks", uid(7), "status", "In-Progress", "in_progress"), ("tasks", uid(7), "priority", " HIGH", "high"),
        ("tags", uid(2), "name", "Home ", "home"), ("tags", uid(3), "id", uid(3), uid(2)), ("tags", uid(4), "id", uid(4), uid(2))}
    assert sorted((r.task_id, r.tag_id) for r in tables["task_tags"].collect()) == [
        (uid(7), uid(2)), (uid(8), uid(2)), (uid(8), uid(5))]
    assert upkeep.standardize_stored_values(tables["tasks"], tables["tags"], tables["task_tags"])[1].count() == 0


def test_standard_spellings_on_the_tables(spark, small, store):
    _, rows = store
    want = Counter()
    for task in rows["tasks"]:
        for column, known in (("status", TASK_STATUSES), ("priority", TASK_PRIORITIES)):
            new = _standard(task[column])
            new = new.replace("-", "_") if new and column == "status" else new
            want[column] += new in known and new != task[column]
    got = Counter(r["column_name"] for r in upkeep_jobs.standardize_stored_values(spark, small).collect())
    assert {c: got[c] for c in want} == dict(want)


def test_purge_removes_what_hangs_on_old_deletions(spark, small, store):
    _, rows = store
    old = lambda r: r["deleted_at"] is not None and r["deleted_at"] < NOW - dt.timedelta(days=30)
    gone = {name: {r["id"] for r in rows[name] if old(r)} for name in ("tasks", "tags")}
    want = {(name, key) for name, keys in gone.items() for key in keys}
    want |= {("task_tags", f"{r['task_id']}|{r['tag_id']}") for r in rows["task_tags"]
             if r["task_id"] in gone["tasks"] or r["tag_id"] in gone["tags"]}
    want |= {("reminders", r["id"]) for r in rows["reminders"] if r["task_id"] in gone["tasks"]}
    assert want
    assert sorted(tuple(r) for r in upkeep_jobs.purge_deleted(spark, small).collect()) == sorted(want)


def test_activity_summary_counts_every_record_once(spark, small, store):
    _, rows = store
    live = {(t["id"], t["user_id"]) for t in rows["tasks"] if t["deleted_at"] is None}
    want = defaultdict(Counter)
    for user in [r["id"] for r in rows["users"]] + [r["user_id"] for r in rows["tasks"] + rows["reminders"]]:
        want[user]["live_tasks"] += 0
    for t in rows["tasks"]:
        want[t["user_id"]]["live_tasks" if t["deleted_at"] is None else "deleted_tasks"] += 1
        if t["deleted_at"] is None and t["due_at"] and t["due_at"] < NOW and _standard(t["status"]) != "done":
            want[t["user_id"]]["overdue_tasks"] += 1
    for r in rows["reminders"]:
        want[r["user_id"]]["pending_reminders"] += r["status"] == "pending" and (r["task_id"], r["user_id"]) in live
    got = {r["user_id"]: Counter({k: v for k, v in r.asDict().items() if k != "user_id"})
           for r in upkeep_jobs.user_activity_summary(spark, small).collect()}
    assert got == want


def test_scheduler_adds_each_missing_reminder_once(store):
    found, rows = store
    tables, added = reports.schedule_task_reminders(found["users"], found["tasks"], found["reminders"])
    slots = {(r["task_id"], r["user_id"], r["type"], r["remind_at"]) for r in rows["reminders"]}
    ids = {u["id"] for u in rows["users"]}
    want = {(t["id"], t["user_id"], "due_now", t["due_at"]) for t in rows["tasks"]
            if t["deleted_at"] is None and t["user_id"] in ids and t["due_at"] and t["due_at"] >= NOW
            and _standard(t["status"]) != "done"} - slots
    assert want
    assert sorted(tuple(r)[:4] for r in added.collect()) == sorted(want)
    assert tables["reminders"].count() == len(rows["reminders"]) + len(want)
    assert reports.schedule_task_reminders(found["users"], found["tasks"], tables["reminders"])[1].count() == 0


def test_completion_curve_of_stated_tasks(spark):
    day = lambda n: ts(f"2026-06-{n:02d}T00:00:00Z")
    made = [(1, "low", 1, 3, None), (2, " Low", 1, 3, 4), (3, "low", 1, None, 2), (4, "low", 1, None, None), (5, "low", 5, 4, None),
            (6, "low", 1, 11, None), (7, None, 2, 2, 2)]
    t = tasks(spark, [{"id": uid(n), "user_id": uid(1), "title": "t", "description": "d", "priority": p, "created_at": day(c),
                       "completed_at": done and day(done), "deleted_at": gone and day(gone)} for n, p, c, done, gone in made])
    out = {(r[0], r[1]): tuple(r)[2:] for r in reports.completion_curve(t.union(t)).collect()}
    assert out == {("low", 2): (4, 2, 0.5), ("low", 10): (2, 1, 0.25), (None, 0): (1, 1, 0.0)}


def test_forecast_equals_a_walk_through_all_rounds(spark, monkeypatch, store):
    found, rows = store
    monkeypatch.setattr(reports, "CLAIMS_AT_A_TIME", 3)
    live = {(t["id"], t["user_id"]) for t in rows["tasks"] if t["deleted_at"] is None}
    lease = NOW - dt.timedelta(minutes=10)
    queue = sorted((r["remind_at"], r["id"]) for r in rows["reminders"] if (r["task_id"], r["user_id"]) in live
                   and (r["status"] == "pending" or r["status"] == "processing" and r["updated_at"] < lease))
    want, at, clock = {}, 0, NOW
    while at < len(queue):
        batch = [r for r in queue[at:at + 4] if r[0] <= clock]
        want |= {key: clock for _, key in batch}
        at += len(batch)
        clock += dt.timedelta(hours=1)
    got = {r["id"]: r["claimed_at"] for r in reports.forecast_deliveries(
        found["reminders"], found["tasks"], limit=4, seconds=3600).collect()}
    assert got == want


def test_reports_of_empty_tables(spark):
    u, t, r = users(spark, []), tasks(spark, []), reminders(spark, [])
    for frame in (reports.user_activity_summary(u, t, r), reports.completion_curve(t), reports.forecast_deliveries(r, t)):
        assert frame.count() == 0
    assert set(upkeep.repair_store({"users": u, "tasks": t, "tags": tags(spark, []), "task_tags": links(spark, []), "reminders": r})[0]) == set(STORE_TABLES)
