"""A day of write calls applied to the whole store, kind by kind.

Within a kind, requests apply in ``seq`` order (see the mutation operators).
Across kinds, one batch applies the kinds in dependency order, so that rows
exist before they are changed, linked or removed:

inserts (users, tasks, tags, reminders), account updates, patches, link
changes, cancels, then deletes (reminders, tags, tasks, accounts).

This can differ from strict arrival order when, within one batch, a later
call of an earlier kind depends on an earlier call of a later kind (for
example a task created after it was deleted).  Each step's changed table is
checkpointed, so the plan of step ``n`` does not carry the lineage of the
steps before it; the tables of the step before are then deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklake.functions.text import canonical_uuid, split_id_list, unicode_trim
from tasklake.operators import lookups, mutations, tags as tag_ops
from tasklake.session import cut_lineage, step_checkpoints

WRITE_ORDER = [
    "insert_user", "update_user", "insert_task", "insert_tag", "insert_reminder",
    "patch_task", "patch_tag", "patch_reminder", "attach_tag", "detach_tag", "replace_tags",
    "cancel_reminder", "delete_reminder", "delete_tag", "delete_task", "delete_tasks",
    "delete_all_tasks", "delete_user",
]


def _step(kind: str, api: DataFrame, s: dict):
    m = mutations
    if kind == "insert_user":
        return m.insert_users(api, s["users"])
    if kind == "update_user":
        return m.update_users(api, s["users"])
    if kind == "insert_task":
        return m.insert_tasks(api, s["users"], s["tasks"])
    if kind == "insert_tag":
        return m.insert_tags(api, s["users"], s["tags"])
    if kind == "insert_reminder":
        return m.insert_reminders(api, s["users"], s["tasks"], s["reminders"])
    if kind == "patch_task":
        return m.patch_tasks(api, s["users"], s["tasks"])
    if kind == "patch_tag":
        return m.patch_tags(api, s["users"], s["tags"])
    if kind == "patch_reminder":
        return m.patch_reminders(api, s["users"], s["tasks"], s["reminders"])
    if kind == "attach_tag":
        return m.attach_tags(api, s["users"], s["tasks"], s["tags"], s["task_tags"])
    if kind == "detach_tag":
        return m.detach_tags(api, s["users"], s["tasks"], s["tags"], s["task_tags"])
    if kind == "replace_tags":
        return m.replace_task_tags(api, s["users"], s["tasks"], s["tags"], s["task_tags"])
    if kind == "cancel_reminder":
        return m.cancel_reminders(api, s["users"], s["reminders"])
    if kind == "delete_reminder":
        return m.delete_reminders(api, s["users"], s["reminders"])
    if kind == "delete_tag":
        return m.delete_tags(api, s["users"], s["tags"])
    if kind == "delete_task":
        return m.delete_task(api, s["users"], s["tasks"], s["reminders"])
    if kind == "delete_tasks":
        return m.delete_tasks_by_ids(api, s["users"], s["tasks"], s["reminders"])
    if kind == "delete_all_tasks":
        return m.delete_tasks_by_owner(api, s["users"], s["tasks"], s["reminders"])
    if kind == "delete_user":
        return m.delete_users(api, s)
    raise ValueError(kind)


def _flagged(df: DataFrame, tests: list[tuple[str, DataFrame]]) -> DataFrame:
    """``df`` with ``_hot``: some column's value is among the matching keys."""
    flags = []
    for i, (col, keys) in enumerate(tests):
        k = keys.select(F.col("_key").alias(f"_k{i}")).distinct()
        df = df.join(k, F.col(col) == F.col(f"_k{i}"), "left")
        flags.append(F.col(f"_k{i}").isNotNull())
    hot = flags[0]
    for f in flags[1:]:
        hot = hot | f
    return df.withColumn("_hot", hot).drop(*[f"_k{i}" for i in range(len(tests))])


def batch_scope(calls: DataFrame, store: dict) -> tuple[dict, dict]:
    """Split every table into the rows a batch of write calls can touch and the rest.

    A call only reads and changes rows of its caller, of the ids it names,
    of accounts holding the usernames or emails it asks for, and rows hanging
    off those (tasks and tags of touched users, links and reminders of touched
    tasks, tags and users).  Deciding the batch on that part alone gives the
    same outcomes, and the untouched rest is read once and written once,
    however many kinds the batch applies.  Returns (touched, untouched).
    """
    def key(c):
        return c.alias("_key")

    refs = calls.select(F.explode(F.array_compact(F.concat(
        F.array(canonical_uuid(F.col("target_id")), canonical_uuid(F.col("task_id")),
                canonical_uuid(F.col("tag_id"))),
        F.coalesce(F.transform(split_id_list(F.col("ids")), lambda x: canonical_uuid(x)),
                   F.array().cast("array<string>")),
        F.coalesce(F.transform("tag_ids", lambda x: canonical_uuid(unicode_trim(x))),
                   F.array().cast("array<string>"))))).alias("_key"))
    users = store["users"]
    wanted_names = calls.select(key(F.col("username"))).where(F.col("_key").isNotNull())
    wanted_emails = calls.select(key(F.col("email"))).where(F.col("_key").isNotNull())
    holders = _flagged(users.select("id", "username", "email"),
                       [("username", wanted_names), ("email", wanted_emails)]) \
        .where("_hot").select(key(F.col("id")))
    hot_users = cut_lineage(calls.select(key(F.col("user_id"))).where(F.col("_key").isNotNull())
                            .unionByName(refs).unionByName(holders).distinct())
    refs = cut_lineage(refs.distinct())
    t = _flagged(store["tasks"], [("user_id", hot_users), ("id", refs)])
    g = _flagged(store["tags"], [("user_id", hot_users), ("id", refs)])
    hot_tasks = cut_lineage(t.where("_hot").select(key(F.col("id"))).distinct())
    hot_tags = cut_lineage(g.where("_hot").select(key(F.col("id"))).distinct())
    flagged = {
        "users": _flagged(users, [("id", hot_users)]),
        "tasks": t,
        "tags": g,
        "task_tags": _flagged(store["task_tags"], [("user_id", hot_users), ("task_id", hot_tasks),
                                                   ("tag_id", hot_tags)]),
        "reminders": _flagged(store["reminders"], [("user_id", hot_users), ("task_id", hot_tasks),
                                                   ("id", refs)]),
    }
    touched = {n: df.where("_hot").drop("_hot") for n, df in flagged.items()}
    untouched = {n: df.where(~F.col("_hot")).drop("_hot") for n, df in flagged.items()}
    return touched, untouched


def apply_to_touched(api_requests: DataFrame, store: dict) -> tuple[dict, dict, dict, DataFrame]:
    """Apply write calls to the rows they can touch: (those rows before, all other rows, those rows after, outcomes).

    The touched rows go through one step for each kind that occurs, and each
    step's changed table is checkpointed.  Outcomes are seq, kind and outcome.
    """
    api = cut_lineage(api_requests.where(F.col("kind").isin(*WRITE_ORDER))
                      .dropDuplicates(["seq"]))
    touched, untouched = batch_scope(api, store)
    touched = {name: cut_lineage(df) for name, df in touched.items()}
    state = dict(touched)
    present = {r["kind"] for r in api.select("kind").distinct().collect()}  # no more than the kinds listed above
    outcomes = [api.limit(0).select("seq", "kind", F.lit("").alias("outcome"))]
    for kind in (k for k in WRITE_ORDER if k in present):
        with step_checkpoints() as made:
            changed, out = _step(kind, api, state)
            after = {name: cut_lineage(df) for name, df in changed.items()}
            # A replacement returns a row for each tag; its outcome counts once.
            outcomes.append(cut_lineage(out.select("seq", F.lit(kind).alias("kind"), "outcome").distinct()))
            kept = [*after.values(), outcomes[-1]]
            made[:] = [df for df in made if not any(df is k for k in kept)]
            made += [state[name] for name in after if state[name] is not touched[name]]
            state |= after
    return touched, untouched, state, reduce(DataFrame.unionByName, outcomes)


def apply_changes(api_requests: DataFrame, store: dict) -> tuple[dict, DataFrame]:
    """Apply every write call to the store: (new tables, seq/kind/outcome rows).

    Rows that no call can touch are added back once at the end.
    """
    _, untouched, state, outcomes = apply_to_touched(api_requests, store)
    return {name: untouched[name].unionByName(state[name]) for name in store}, outcomes


def classify(api_requests: DataFrame, store: dict) -> DataFrame:
    """Outcome code of every call, each kind judged against the input tables."""
    s = store
    api = api_requests
    parts = []
    for kind in WRITE_ORDER:
        _, out = _step(kind, api, s)
        parts.append(out.select("seq", F.lit(kind).alias("kind"), "outcome").distinct())
    reads = {
        "get_task": lookups.lookup_tasks(api, s["users"], s["tasks"]),
        "get_tag": lookups.lookup_tags(api, s["users"], s["tags"]),
        "list_tags": lookups.list_tags(api, s["users"], s["tags"]),
        "get_user": lookups.lookup_users(api, s["users"]),
        "get_reminder": lookups.lookup_reminders(api, s["users"], s["reminders"], s["tasks"]),
        "task_reminders": lookups.reminders_for_tasks(api, s["users"], s["reminders"], s["tasks"]),
        "get_tasks_tags": tag_ops.tags_for_tasks(api, s["users"], s["tasks"], s["tags"],
                                                 s["task_tags"]),
        "tag_tasks": tag_ops.tasks_for_tags(api, s["users"], s["tasks"], s["tags"],
                                            s["task_tags"]),
    }
    for kind, out in reads.items():
        parts.append(out.select("seq", F.lit(kind).alias("kind"), "outcome").distinct())
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
