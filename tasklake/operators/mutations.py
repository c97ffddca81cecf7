"""Write calls applied to whole tables: one call kind over all its requests.

Each function takes the request log and the input tables and returns the new
tables (only those it changes) and one outcome row per request.  Requests of
a kind are applied as if one at a time in ``seq`` order; a request's ``now``
is its ``received_at``.  Most kinds only compete for a key (a task to delete,
a slot to take): there the first eligible request of each key wins, which is
one grouped minimum.  Kinds that move unique values (renames, reschedules,
account updates) go through :mod:`tasklake.operators.sequential`.

Tables are never updated in place: the new version of a table is a full
DataFrame, written by the caller to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklake.functions.text import derived_uuid, is_blank, unicode_trim
from tasklake.operators.ranking import number_within_groups, running_last
from tasklake.operators.requests import calls, first_failure, uuid_of, with_known_caller
from tasklake.operators.sequential import first_wins, resolve_in_order
from tasklake.operators.tasks import live
from tasklake.operators.tags import accepted_replacements
from tasklake.session import cut_lineage
from tasklake.operators.validation import (MAX_LEN, email_ok, id_list, stored_tag_name,
                                           too_long)

PRIORITIES = ["low", "medium", "high"]
REMINDER_TYPES = ["before_due", "due_now"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _apply(table: DataFrame, updates: DataFrame, key: str, ukey: str,
           changes: dict[str, Column]) -> DataFrame:
    """``table`` with ``changes`` applied to rows whose ``key`` matches ``updates``."""
    j = table.join(updates, F.col(key) == F.col(ukey), "left")
    hit = F.col(ukey).isNotNull()
    return j.select(*[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes
                      else F.col(c) for c in table.columns])


def _user_account_invalid() -> Column:
    bad = F.lit(False)
    for c in ("username", "email", "password"):
        bad = bad | is_blank(c) | (F.length(F.col(c)) > MAX_LEN[c])
    return bad | ~email_ok("email")


ACCOUNT_KEYS = [("username",), ("email",)]


# Users ----------------------------------------------------------------------

def insert_users(api_requests: DataFrame, users: DataFrame):
    """Sign-ups: (new users table, outcomes).  Username and email stay unique."""
    reqs = calls(api_requests, "insert_user")
    reqs = reqs.withColumn("outcome", F.when(_user_account_invalid(), F.lit("invalid")))
    valid = reqs.where(F.col("outcome").isNull()).withColumn("eid", F.concat(F.lit("new:"), F.col("seq")))
    decided, _ = resolve_in_order(valid, users.select(F.col("id").alias("eid"), "username", "email"),
                                  ["username", "email"], ACCOUNT_KEYS)
    out = reqs.join(decided.select("seq", F.col("outcome").alias("_o")), "seq", "left")
    out = out.withColumn("outcome", F.coalesce("outcome", "_o"))
    added = out.where(F.col("outcome") == "ok").select(
        derived_uuid(F.lit("users"), F.col("seq"), F.unix_micros("received_at")).alias("id"),
        "username", "email", "password", F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    return ({"users": users.unionByName(added)},
            out.select("seq", "outcome", "username", "email"))


def update_users(api_requests: DataFrame, users: DataFrame):
    """Account updates: (new users table, outcomes)."""
    reqs = calls(api_requests, "update_user").withColumn("_uid", uuid_of("target_id"))
    ids = users.select(F.col("id").alias("_known")).distinct()
    reqs = reqs.join(ids, F.col("_uid") == F.col("_known"), "left")
    reqs = reqs.withColumn("outcome", first_failure([
        (F.col("_uid").isNull() | _user_account_invalid(), "invalid"),
        (F.col("_known").isNull(), "not_found")], default=None))
    values = ["username", "email", "password"]
    decided, changed = resolve_in_order(reqs.where(F.col("outcome").isNull()).withColumnRenamed("_uid", "eid"),
                                        users.select(F.col("id").alias("eid"), *values), values, ACCOUNT_KEYS)
    out = reqs.join(decided.select("seq", F.col("outcome").alias("_o"), F.col("eid").alias("_id"),
                                   F.col("username").alias("_un"), F.col("email").alias("_em")),
                    "seq", "left")
    out = out.withColumn("outcome", F.coalesce("outcome", "_o"))
    ok = F.col("outcome") == "ok"
    changed = changed.select(
        F.col("eid").alias("_e"), F.col("username").alias("_n_username"),
        F.col("email").alias("_n_email"), F.col("password").alias("_n_password"), "changed_at")
    new_users = _apply(users, changed, "id", "_e", {
        "username": F.col("_n_username"), "email": F.col("_n_email"),
        "password": F.col("_n_password"), "updated_at": F.col("changed_at")})
    return ({"users": new_users},
            out.select("seq", "outcome", F.when(ok, F.col("_id")).alias("id"),
                       F.when(ok, F.col("_un")).alias("username"),
                       F.when(ok, F.col("_em")).alias("email")))


def delete_users(api_requests: DataFrame, store: dict):
    """Hard-delete accounts and everything they own: (new tables, outcomes)."""
    reqs = calls(api_requests, "delete_user").withColumn("_uid", uuid_of("target_id"))
    reqs = reqs.withColumn("outcome", F.when(F.col("_uid").isNull(), F.lit("invalid"))
                           .otherwise(F.lit("ok")))
    first = (reqs.where(F.col("outcome") == "ok").groupBy("_uid")
             .agg(F.min("seq").alias("_by")))
    users, tasks, tags = store["users"], store["tasks"], store["tags"]
    links, reminders = store["task_tags"], store["reminders"]

    def remover(df: DataFrame, col: str, name: str) -> DataFrame:
        f = first.select(F.col("_uid").alias(f"_u_{name}"), F.col("_by").alias(f"_by_{name}"))
        return df.join(f, F.col(col) == F.col(f"_u_{name}"), "left").drop(f"_u_{name}")

    task_owner = tasks.select(F.col("id").alias("_to_id"), F.col("user_id").alias("_to_u")).distinct()
    tag_owner = tags.select(F.col("id").alias("_go_id"), F.col("user_id").alias("_go_u")).distinct()

    t = remover(tasks, "user_id", "own").withColumn("_by", F.col("_by_own"))
    g = remover(tags, "user_id", "own").withColumn("_by", F.col("_by_own"))
    lk = (links.join(task_owner, F.col("task_id") == F.col("_to_id"), "left")
          .join(tag_owner, F.col("tag_id") == F.col("_go_id"), "left"))
    lk = remover(remover(remover(lk, "user_id", "own"), "_to_u", "task"), "_go_u", "tag")
    lk = lk.withColumn("_by", F.least("_by_own", "_by_task", "_by_tag"))
    rm = reminders.join(task_owner, F.col("task_id") == F.col("_to_id"), "left")
    rm = remover(remover(rm, "user_id", "own"), "_to_u", "task")
    rm = rm.withColumn("_by", F.least("_by_own", "_by_task"))

    def counts(df, name):
        return df.where(F.col("_by").isNotNull()).groupBy(F.col("_by").alias("seq")).agg(
            F.count("*").alias(name))

    out = reqs.select("seq", "outcome")
    for df, name in ((t, "tasks_removed"), (g, "tags_removed"), (lk, "links_removed"),
                     (rm, "reminders_removed")):
        out = out.join(counts(df, name), "seq", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    gone = first.select(F.col("_uid").alias("_gone"))
    new = {
        "users": users.join(gone, F.col("id") == F.col("_gone"), "left_anti"),
        "tasks": t.where(F.col("_by").isNull()).select(*tasks.columns),
        "tags": g.where(F.col("_by").isNull()).select(*tags.columns),
        "task_tags": lk.where(F.col("_by").isNull()).select(*links.columns),
        "reminders": rm.where(F.col("_by").isNull()).select(*reminders.columns),
    }
    return new, out


# Tasks ----------------------------------------------------------------------

def insert_tasks(api_requests: DataFrame, users: DataFrame, tasks: DataFrame):
    """Create tasks: (new tasks table, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "insert_task"), users)
    invalid = (is_blank("title") | is_blank("description") | F.col("due_at").isNull()
               | (F.col("priority").isNotNull() & ~F.col("priority").isin(*PRIORITIES))
               | (F.col("due_at") < F.col("received_at")))
    reqs = reqs.withColumn("outcome", first_failure([(~F.col("known"), "unknown_user"),
                                                     (invalid, "invalid")]))
    ok = F.col("outcome") == "ok"
    priority = F.coalesce(F.col("priority"), F.lit("medium"))
    added = reqs.where(ok).select(
        derived_uuid(F.lit("tasks"), F.col("seq"), F.unix_micros("received_at")).alias("id"),
        "user_id", "title", "description", F.lit("todo").alias("status"),
        priority.alias("priority"), "due_at", F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"))
    out = reqs.select("seq", "outcome", F.when(ok, F.lit("todo")).alias("status"),
                      F.when(ok, priority).alias("priority"), F.when(ok, F.col("due_at")).alias("due_at"),
                      F.when(ok, F.col("received_at")).alias("created_at"))
    return {"tasks": tasks.unionByName(added)}, out


def _live_task_keys(tasks: DataFrame) -> DataFrame:
    return live(tasks).select(F.col("id").alias("_lt"), F.col("user_id").alias("_lu")).distinct()


def patch_tasks(api_requests: DataFrame, users: DataFrame, tasks: DataFrame):
    """Patch title, description, priority or due time: (new tasks table, outcomes).

    Patches never delete, so a request's outcome depends only on the input
    table; the values after each ok request are a running fold (the last
    supplied value of each field) over the task's ok requests in seq order.
    """
    reqs = with_known_caller(calls(api_requests, "patch_task"), users).withColumn(
        "_tid", uuid_of("target_id"))
    reqs = reqs.join(_live_task_keys(tasks), (F.col("_tid") == F.col("_lt"))
                     & (F.col("user_id") == F.col("_lu")), "left")
    bad_values = ((F.col("priority").isNotNull() & ~F.col("priority").isin(*PRIORITIES))
                  | (F.col("due_at").isNotNull() & (F.col("due_at") < F.col("received_at"))))
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"), (F.col("_tid").isNull(), "invalid"),
        (bad_values, "invalid"), (F.col("_lt").isNull(), "not_found")]))
    ok = reqs.where(F.col("outcome") == "ok")
    old = live(tasks).select(F.col("id").alias("_oid"), F.col("title").alias("_o_title"),
                             F.col("description").alias("_o_description"),
                             F.col("priority").alias("_o_priority"),
                             F.col("due_at").alias("_o_due_at")).distinct()
    # The last supplied value of each field up to each request; a task patched
    # very often is split across tasks by the range-partitioned fold.
    folded = running_last(ok.select("seq", "_tid", "received_at", "title", "description",
                                    "priority", "due_at"), ["_tid"], "seq", {
        "_title": F.when(~is_blank("title"), F.col("title")),
        "_description": F.when(~is_blank("description"), F.col("description")),
        "_priority": F.col("priority"),
        "_due_at": F.col("due_at")})
    folded = folded.join(old, F.col("_tid") == F.col("_oid"), "left").select(
        "seq", "_tid", "received_at",
        *[F.coalesce(F.col(f"_{c}"), F.col(f"_o_{c}")).alias(c)
          for c in ("title", "description", "priority", "due_at")])
    out = reqs.select("seq", "outcome").join(folded, "seq", "left").select(
        "seq", "outcome", F.col("_tid").alias("id"), "title", "description", "priority", "due_at",
        F.col("received_at").alias("updated_at"))
    # The state after each task's last ok request: a grouped max_by (partial
    # aggregation before the shuffle), not a window over the task.
    fields = ("title", "description", "priority", "due_at", "received_at")
    final = folded.groupBy("_tid").agg(
        F.max_by(F.struct(*fields), F.col("seq")).alias("_last")).select(
        F.col("_tid").alias("_u"), *[F.col(f"_last.{c}").alias(f"_n_{c}") for c in fields[:-1]],
        F.col("_last.received_at").alias("_n_updated_at"))
    new_tasks = _apply(tasks, final, "id", "_u",
                       {c: F.col(f"_n_{c}") for c in ("title", "description", "priority",
                                                       "due_at", "updated_at")})
    return {"tasks": new_tasks}, out


def _soft_delete(tasks: DataFrame, winners: DataFrame) -> DataFrame:
    """Set deleted_at on live tasks named by ``winners`` (_w_id, _w_at)."""
    j = tasks.join(winners, F.col("id") == F.col("_w_id"), "left")
    hit = F.col("_w_id").isNotNull() & F.col("deleted_at").isNull()
    return j.select(*[F.when(hit, F.col("_w_at")).otherwise(F.col(c)).alias(c)
                      if c == "deleted_at" else F.col(c) for c in tasks.columns])


def _reminders_by_task(reminders: DataFrame, winners: DataFrame) -> DataFrame:
    """Reminders joined to the request that deletes their task (by task id alone)."""
    return reminders.join(winners, F.col("task_id") == F.col("_w_id"), "left")


def _deletion_result(tasks, reminders, winners):
    """New tasks and reminders tables, and removed-reminder counts per seq."""
    new_tasks = _soft_delete(tasks, winners)
    rj = _reminders_by_task(reminders, winners)
    removed = (rj.where(F.col("_w_id").isNotNull()).groupBy(F.col("_w_seq").alias("seq"))
               .agg(F.count("*").alias("reminders_removed")))
    new_reminders = rj.where(F.col("_w_id").isNull()).select(*reminders.columns)
    return new_tasks, new_reminders, removed


def delete_task(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                reminders: DataFrame):
    """Soft-delete single tasks: (new tasks and reminders tables, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "delete_task"), users).withColumn(
        "_tid", uuid_of("target_id"))
    reqs = reqs.join(_live_task_keys(tasks), (F.col("_tid") == F.col("_lt"))
                     & (F.col("user_id") == F.col("_lu")), "left")
    pre = first_failure([(~F.col("known"), "unknown_user"), (F.col("_tid").isNull(), "invalid"),
                         (F.col("_lt").isNull(), "not_found")])
    reqs = reqs.withColumn("outcome", pre)
    eligible = first_wins(reqs.where(F.col("outcome") == "ok"), ["_tid"])
    winners = eligible.where("first").select(F.col("_tid").alias("_w_id"),
                                             F.col("received_at").alias("_w_at"),
                                             F.col("seq").alias("_w_seq"))
    new_tasks, new_reminders, removed = _deletion_result(tasks, reminders, winners)
    out = (reqs.select("seq", "outcome")
           .join(winners.select(F.col("_w_seq").alias("seq"), F.lit(True).alias("_won")), "seq", "left")
           .withColumn("outcome", F.when((F.col("outcome") == "ok") & F.col("_won").isNull(),
                                         F.lit("not_found")).otherwise(F.col("outcome")))
           .join(removed, "seq", "left")
           .select("seq", "outcome", F.coalesce("reminders_removed", F.lit(0)).cast("long")
                   .alias("reminders_removed")))
    return {"tasks": new_tasks, "reminders": new_reminders}, out


def _bulk_delete_eligible(api_requests: DataFrame, users: DataFrame, tasks: DataFrame):
    reqs = with_known_caller(calls(api_requests, "delete_tasks"), users)
    valid, ids = id_list("ids")
    reqs = reqs.withColumn("_valid", valid).withColumn("_ids", ids)
    reqs = reqs.withColumn("outcome", first_failure([(~F.col("known"), "unknown_user"),
                                                     (~F.col("_valid"), "invalid")], default=None))
    pairs = (reqs.where(F.col("outcome").isNull())
             .select("seq", "user_id", "received_at", F.explode("_ids").alias("_tid")))
    pairs = pairs.join(_live_task_keys(tasks), (F.col("_tid") == F.col("_lt"))
                       & (F.col("user_id") == F.col("_lu")), "left_semi")
    return reqs, pairs


def delete_tasks_by_ids(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                        reminders: DataFrame):
    """Soft-delete the caller's listed live tasks: (new tables, outcomes)."""
    reqs, pairs = _bulk_delete_eligible(api_requests, users, tasks)
    won = first_wins(pairs, ["_tid"]).where("first")
    winners = won.select(F.col("_tid").alias("_w_id"), F.col("received_at").alias("_w_at"),
                         F.col("seq").alias("_w_seq"))
    new_tasks, new_reminders, removed = _deletion_result(tasks, reminders, winners)
    deleted = won.groupBy("seq").agg(F.count("*").alias("deleted"))
    out = (reqs.select("seq", "outcome").join(deleted, "seq", "left").join(removed, "seq", "left")
           .withColumn("outcome", F.coalesce("outcome", F.when(F.col("deleted") > 0, F.lit("ok"))
                                             .otherwise(F.lit("not_found"))))
           .select("seq", "outcome", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"),
                   F.coalesce("reminders_removed", F.lit(0)).cast("long").alias("reminders_removed")))
    return {"tasks": new_tasks, "reminders": new_reminders}, out


def delete_tasks_by_owner(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                          reminders: DataFrame):
    """Soft-delete all live tasks of the caller: (new tables, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "delete_all_tasks"), users)
    reqs = reqs.withColumn("outcome", F.when(~F.col("known"), F.lit("unknown_user")))
    firsts = first_wins(reqs.where(F.col("outcome").isNull()), ["user_id"]).where("first")
    owned = live(tasks).select(F.col("id").alias("_tid"), F.col("user_id").alias("_owner")).distinct()
    won = firsts.join(owned, F.col("user_id") == F.col("_owner"), "inner")
    winners = won.select(F.col("_tid").alias("_w_id"), F.col("received_at").alias("_w_at"),
                         F.col("seq").alias("_w_seq"))
    new_tasks, new_reminders, removed = _deletion_result(tasks, reminders, winners)
    deleted = won.groupBy("seq").agg(F.count("*").alias("deleted"))
    out = (reqs.select("seq", "outcome").join(deleted, "seq", "left").join(removed, "seq", "left")
           .withColumn("outcome", F.coalesce("outcome", F.when(F.col("deleted") > 0, F.lit("ok"))
                                             .otherwise(F.lit("not_found"))))
           .select("seq", "outcome", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"),
                   F.coalesce("reminders_removed", F.lit(0)).cast("long").alias("reminders_removed")))
    return {"tasks": new_tasks, "reminders": new_reminders}, out


def cascade_reminders(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                      reminders: DataFrame):
    """Reminders removed by the day's task deletions: (new reminders table, removed rows).

    A task is deleted by the first eligible delete of any of the three kinds;
    whichever request wins, the set of deleted tasks is every live task that
    some eligible request names, so the cascade needs no ordering.
    """
    single = with_known_caller(calls(api_requests, "delete_task"), users).where("known").select(
        uuid_of("target_id").alias("_tid"), "user_id")
    _, bulk = _bulk_delete_eligible(api_requests, users, tasks)
    owners = with_known_caller(calls(api_requests, "delete_all_tasks"), users).where("known") \
        .select(F.col("user_id").alias("_owner")).distinct()
    owned = live(tasks).select(F.col("id").alias("_tid"), "user_id").distinct()
    by_owner = owned.join(owners, F.col("user_id") == F.col("_owner"), "left_semi")
    single = single.join(_live_task_keys(tasks), (F.col("_tid") == F.col("_lt"))
                         & (F.col("user_id") == F.col("_lu")), "left_semi")
    deleted = _union([single.select("_tid"), bulk.select("_tid"), by_owner.select("_tid")]).distinct()
    j = reminders.join(deleted.select(F.col("_tid").alias("_d")), F.col("task_id") == F.col("_d"),
                       "left")
    removed = j.where(F.col("_d").isNotNull()).select(F.col("id").alias("reminder_id"), "task_id",
                                                      "status")
    return {"reminders": j.where(F.col("_d").isNull()).select(*reminders.columns)}, removed


# Tags -----------------------------------------------------------------------

def insert_tags(api_requests: DataFrame, users: DataFrame, tags: DataFrame):
    """Create tags with stored names: (new tags table, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "insert_tag"), users).withColumn(
        "_name", stored_tag_name(F.col("name")))
    invalid = (is_blank("name") | is_blank("color") | (F.length("_name") > MAX_LEN["name"])
               | too_long("color"))
    taken = tags.select(F.col("user_id").alias("_tu"), F.col("name").alias("_tn")).distinct()
    reqs = reqs.join(taken, (F.col("user_id") == F.col("_tu")) & (F.col("_name") == F.col("_tn")),
                     "left")
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"), (invalid, "invalid"),
        (F.col("_tu").isNotNull(), "conflict")], default=None))
    ranked = first_wins(reqs.where(F.col("outcome").isNull()), ["user_id", "_name"]).select(
        "seq", "first")
    reqs = reqs.join(ranked, "seq", "left").withColumn(
        "outcome", F.coalesce("outcome", F.when(F.col("first"), F.lit("ok"))
                              .otherwise(F.lit("conflict"))))
    ok = F.col("outcome") == "ok"
    added = reqs.where(ok).select(
        derived_uuid(F.lit("tags"), F.col("seq"), F.unix_micros("received_at")).alias("id"), "user_id",
        F.col("_name").alias("name"), "color", F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    out = reqs.select("seq", "outcome", F.when(ok, F.col("_name")).alias("name"),
                      F.when(ok, F.col("color")).alias("color"))
    return {"tags": tags.unionByName(added)}, out


def patch_tags(api_requests: DataFrame, users: DataFrame, tags: DataFrame):
    """Rename or recolour live tags in seq order: (new tags table, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "patch_tag"), users).withColumn(
        "_gid", uuid_of("target_id"))
    live_tags = live(tags).select(F.col("id").alias("_lg"), F.col("user_id").alias("_lgu")).distinct()
    reqs = reqs.join(live_tags, (F.col("_gid") == F.col("_lg")) & (F.col("user_id") == F.col("_lgu")),
                     "left")
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"), (F.col("_gid").isNull(), "invalid"),
        (F.col("_lg").isNull(), "not_found")], default=None))
    proposals = reqs.where(F.col("outcome").isNull()).select(
        "seq", F.col("_gid").alias("eid"), "received_at", "user_id",
        F.when(~is_blank("name"), stored_tag_name(F.col("name"))).alias("name"),
        F.when(~is_blank("color"), unicode_trim(F.col("color"))).alias("color"))
    values = ["user_id", "name", "color"]
    decided, changed = resolve_in_order(
        proposals, tags.select(F.col("id").alias("eid"), *values), values, [("user_id", "name")],
        limits={c: MAX_LEN[c] for c in ("name", "color")})
    out = reqs.join(decided.select("seq", F.col("outcome").alias("_o"), F.col("eid").alias("_id"),
                                   F.col("name").alias("_nm"), F.col("color").alias("_co")),
                    "seq", "left").withColumn("outcome", F.coalesce("outcome", "_o"))
    ok = F.col("outcome") == "ok"
    changed = changed.select(
        F.col("eid").alias("_e"), F.col("name").alias("_n_name"), F.col("color").alias("_n_color"),
        "changed_at")
    new_tags = _apply(tags, changed, "id", "_e", {"name": F.col("_n_name"),
                                                   "color": F.col("_n_color"),
                                                   "updated_at": F.col("changed_at")})
    return ({"tags": new_tags},
            out.select("seq", "outcome", F.when(ok, F.col("_id")).alias("id"),
                       F.when(ok, F.col("_nm")).alias("name"), F.when(ok, F.col("_co")).alias("color")))


def delete_tags(api_requests: DataFrame, users: DataFrame, tags: DataFrame):
    """Soft-delete live tags: (new tags table, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "delete_tag"), users).withColumn(
        "_gid", uuid_of("target_id"))
    live_tags = live(tags).select(F.col("id").alias("_lg"), F.col("user_id").alias("_lgu")).distinct()
    reqs = reqs.join(live_tags, (F.col("_gid") == F.col("_lg")) & (F.col("user_id") == F.col("_lgu")),
                     "left")
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"), (F.col("_gid").isNull(), "invalid"),
        (F.col("_lg").isNull(), "not_found")]))
    won = first_wins(reqs.where(F.col("outcome") == "ok"), ["_gid"])
    reqs = reqs.join(won.select("seq", "first"), "seq", "left").withColumn(
        "outcome", F.when((F.col("outcome") == "ok") & ~F.col("first"), F.lit("not_found"))
        .otherwise(F.col("outcome")))
    winners = reqs.where(F.col("outcome") == "ok").select(F.col("_gid").alias("_w"),
                                                          F.col("received_at").alias("_at"))
    j = tags.join(winners, F.col("id") == F.col("_w"), "left")
    hit = F.col("_w").isNotNull() & F.col("deleted_at").isNull()
    new_tags = j.select(*[F.when(hit, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "deleted_at"
                          else F.col(c) for c in tags.columns])
    out = reqs.select("seq", "outcome",
                      F.when(F.col("outcome") == "ok", F.col("_gid")).alias("tag_id"))
    return {"tags": new_tags}, out


# Links ----------------------------------------------------------------------

def _link_requests(api_requests, users, tasks, tags, kind):
    reqs = with_known_caller(calls(api_requests, kind), users).withColumn(
        "_tid", uuid_of("task_id")).withColumn("_gid", uuid_of("tag_id"))
    live_tags = live(tags).select(F.col("id").alias("_lg"), F.col("user_id").alias("_lgu")).distinct()
    reqs = (reqs.join(_live_task_keys(tasks), (F.col("_tid") == F.col("_lt"))
                      & (F.col("user_id") == F.col("_lu")), "left")
            .join(live_tags, (F.col("_gid") == F.col("_lg")) & (F.col("user_id") == F.col("_lgu")),
                  "left"))
    return reqs, [(~F.col("known"), "unknown_user"),
                  (F.col("_tid").isNull() | F.col("_gid").isNull(), "invalid"),
                  (F.col("_lt").isNull(), "not_found"), (F.col("_lg").isNull(), "not_found")]


def attach_tags(api_requests: DataFrame, users: DataFrame, tasks: DataFrame, tags: DataFrame,
                task_tags: DataFrame):
    """Link live tasks to live tags: (new task_tags table, outcomes)."""
    reqs, checks = _link_requests(api_requests, users, tasks, tags, "attach_tag")
    existing = task_tags.select(F.col("task_id").alias("_et"), F.col("tag_id").alias("_eg")).distinct()
    reqs = reqs.join(existing, (F.col("_tid") == F.col("_et")) & (F.col("_gid") == F.col("_eg")), "left")
    reqs = reqs.withColumn("outcome", first_failure(
        checks + [(F.col("_et").isNotNull(), "conflict")], default=None))
    won = first_wins(reqs.where(F.col("outcome").isNull()), ["_tid", "_gid"]).select("seq", "first")
    reqs = reqs.join(won, "seq", "left").withColumn(
        "outcome", F.coalesce("outcome", F.when(F.col("first"), F.lit("ok")).otherwise(F.lit("conflict"))))
    added = reqs.where(F.col("outcome") == "ok").select(
        F.col("_tid").alias("task_id"), F.col("_gid").alias("tag_id"), "user_id",
        F.col("received_at").alias("created_at"))
    return {"task_tags": task_tags.unionByName(added)}, reqs.select("seq", "outcome")


def detach_tags(api_requests: DataFrame, users: DataFrame, tasks: DataFrame, tags: DataFrame,
                task_tags: DataFrame):
    """Remove links between live tasks and live tags: (new task_tags table, outcomes)."""
    reqs, checks = _link_requests(api_requests, users, tasks, tags, "detach_tag")
    existing = task_tags.select(F.col("task_id").alias("_et"), F.col("tag_id").alias("_eg"),
                                F.col("user_id").alias("_eu")).distinct()
    reqs = reqs.join(existing, (F.col("_tid") == F.col("_et")) & (F.col("_gid") == F.col("_eg"))
                     & (F.col("user_id") == F.col("_eu")), "left")
    reqs = reqs.withColumn("outcome", first_failure(
        checks + [(F.col("_et").isNull(), "not_found")], default=None))
    won = first_wins(reqs.where(F.col("outcome").isNull()), ["_tid", "_gid", "user_id"]).select(
        "seq", "first")
    reqs = reqs.join(won, "seq", "left").withColumn(
        "outcome", F.coalesce("outcome", F.when(F.col("first"), F.lit("ok")).otherwise(F.lit("not_found"))))
    gone = reqs.where(F.col("outcome") == "ok").select(F.col("_tid").alias("_rt"),
                                                       F.col("_gid").alias("_rg"),
                                                       F.col("user_id").alias("_ru"))
    new_links = task_tags.join(gone, (F.col("task_id") == F.col("_rt")) & (F.col("tag_id") == F.col("_rg"))
                               & (F.col("user_id") == F.col("_ru")), "left_anti")
    return {"task_tags": new_links}, reqs.select("seq", "outcome")


def replace_task_tags(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                      tags: DataFrame, task_tags: DataFrame):
    """Make each task's tag set equal the requested list: (new task_tags, result rows).

    Replacements neither delete tasks nor tags, so each request is judged on
    the input tables.  The ok requests of a task apply in seq order: the last
    one decides the final set.  A link that survives keeps the creation time
    of the first request of the unbroken run of requests that contain it (or
    of the input link when the run starts before the first request).
    """
    # One row per request, read by the result and by the new table: keep it.
    acc = cut_lineage(accepted_replacements(api_requests, users, tasks, tags))
    ok = acc.where(F.col("outcome") == "ok")
    g = live(tags).select(F.col("id").alias("_gid"), F.col("created_at").alias("_gc")).distinct()
    rows = ok.select("seq", "task_id", "user_id", "received_at", F.explode("_wanted").alias("tag_id"))
    rows = rows.join(g, F.col("tag_id") == F.col("_gid"), "left")
    w = Window.partitionBy("seq").orderBy(F.col("_gc").asc_nulls_last(), F.col("tag_id").asc())
    result = rows.select("seq", F.row_number().over(w).cast("int").alias("pos"), "tag_id")
    out = acc.select("seq", "outcome").join(result, "seq", "left").select(
        "seq", "outcome", "pos", "tag_id")
    # Rank each task's ok requests; find every tag's run that reaches the last
    # one.  Ranks come from the range-partitioned numbering and the runs from
    # grouped aggregations, so a task replaced very often is not one window.
    ranked = number_within_groups(ok.select("seq", "task_id", "user_id", "received_at", "_wanted"),
                                  ["task_id", "user_id"], [F.col("seq").asc()], name="_k")
    totals = ok.groupBy("task_id", "user_id").agg(F.count("*").alias("_total"))
    member = (ranked.join(totals, ["task_id", "user_id"])
              .select("task_id", "user_id", "_k", "_total", "received_at",
                      F.explode("_wanted").alias("tag_id")))
    # A run of a tag starts at a request whose predecessor did not list it:
    # an anti join on (task, user, tag, k - 1), no window.
    previous = member.select("task_id", "user_id", "tag_id",
                             (F.col("_k") + 1).alias("_k"))
    starts = member.join(previous, ["task_id", "user_id", "tag_id", "_k"], "left_anti")
    last_start = starts.groupBy("task_id", "user_id", "tag_id").agg(
        F.max("_k").alias("_start_k"), F.max_by("received_at", "_k").alias("_start_at"))
    final = (member.where(F.col("_k") == F.col("_total"))
             .join(last_start, ["task_id", "user_id", "tag_id"]))
    before = task_tags.select(F.col("task_id").alias("_bt"), F.col("tag_id").alias("_bg"),
                              F.col("user_id").alias("_bu"), F.col("created_at").alias("_bc")) \
        .groupBy("_bt", "_bg", "_bu").agg(F.min("_bc").alias("_bc"))
    final = final.join(before, (F.col("task_id") == F.col("_bt")) & (F.col("tag_id") == F.col("_bg"))
                       & (F.col("user_id") == F.col("_bu")), "left")
    created = F.when((F.col("_start_k") == 1) & F.col("_bt").isNotNull(), F.col("_bc")) \
        .otherwise(F.col("_start_at"))
    new_rows = final.select("task_id", "tag_id", "user_id", created.alias("created_at"))
    touched = ok.select(F.col("task_id").alias("_xt"), F.col("user_id").alias("_xu")).distinct()
    kept = task_tags.join(touched, (F.col("task_id") == F.col("_xt")) & (F.col("user_id") == F.col("_xu")),
                          "left_anti")
    return {"task_tags": kept.unionByName(new_rows)}, out


# Reminders ------------------------------------------------------------------

def insert_reminders(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                     reminders: DataFrame):
    """Schedule reminders on live tasks: (new reminders table, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "insert_reminder"), users).withColumn(
        "_tid", uuid_of("task_id"))
    reqs = reqs.join(_live_task_keys(tasks), (F.col("_tid") == F.col("_lt"))
                     & (F.col("user_id") == F.col("_lu")), "left")
    slots = reminders.select(F.col("task_id").alias("_st"), F.col("user_id").alias("_su"),
                             F.col("type").alias("_sy"), F.col("remind_at").alias("_sa")).distinct()
    reqs = reqs.join(slots, (F.col("_tid") == F.col("_st")) & (F.col("user_id") == F.col("_su"))
                     & (F.col("type") == F.col("_sy")) & (F.col("remind_at") == F.col("_sa")), "left")
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"),
        (F.col("_tid").isNull() | ~F.coalesce(F.col("type").isin(*REMINDER_TYPES), F.lit(False))
         | F.col("remind_at").isNull(), "invalid"),
        (F.col("_lt").isNull(), "not_found"),
        (F.col("remind_at") < F.col("received_at"), "invalid"),
        (F.col("_st").isNotNull(), "conflict")], default=None))
    won = first_wins(reqs.where(F.col("outcome").isNull()),
                     ["_tid", "user_id", "type", "remind_at"]).select("seq", "first")
    reqs = reqs.join(won, "seq", "left").withColumn(
        "outcome", F.coalesce("outcome", F.when(F.col("first"), F.lit("ok")).otherwise(F.lit("conflict"))))
    added = reqs.where(F.col("outcome") == "ok").select(
        derived_uuid(F.lit("reminders"), F.col("seq"), F.unix_micros("received_at")).alias("id"),
        F.col("_tid").alias("task_id"), "user_id", "type", F.lit("pending").alias("status"),
        "remind_at", F.lit(0).alias("attempts"), F.lit(None).cast("string").alias("last_attempt_error"),
        F.lit(None).cast("timestamp").alias("sent_at"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    return {"reminders": reminders.unionByName(added)}, reqs.select("seq", "outcome")


def patch_reminders(api_requests: DataFrame, users: DataFrame, tasks: DataFrame,
                    reminders: DataFrame):
    """Change type or time of reminders in seq order: (new reminders table, outcomes)."""
    reqs = with_known_caller(calls(api_requests, "patch_reminder"), users).withColumn(
        "_rid", uuid_of("target_id"))
    visible = reminders.join(_live_task_keys(tasks), (F.col("task_id") == F.col("_lt"))
                             & (F.col("user_id") == F.col("_lu")), "left_semi") \
        .select(F.col("id").alias("_vr"), F.col("user_id").alias("_vu")).distinct()
    reqs = reqs.join(visible, (F.col("_rid") == F.col("_vr")) & (F.col("user_id") == F.col("_vu")), "left")
    bad_type = ~is_blank("type") & ~F.coalesce(F.col("type").isin(*REMINDER_TYPES), F.lit(False))
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"), (F.col("_rid").isNull() | bad_type, "invalid"),
        (F.col("_vr").isNull(), "not_found"),
        (F.col("remind_at").isNotNull() & (F.col("remind_at") < F.col("received_at")), "invalid")],
        default=None))
    none = F.lit(None).cast("string")
    proposals = reqs.where(F.col("outcome").isNull()).select(
        "seq", F.col("_rid").alias("eid"), "received_at", none.alias("task_id"), none.alias("user_id"),
        F.when(~is_blank("type"), F.col("type")).alias("type"), "remind_at")
    slot = ["task_id", "user_id", "type", "remind_at"]
    # Half a slot may be named only, so reminders of one task are judged together.
    decided, changed = resolve_in_order(proposals, reminders.select(F.col("id").alias("eid"), *slot), slot,
                                        [tuple(slot)], meet=[("task_id", "user_id")])
    info = reminders.select(F.col("id").alias("_iid"), F.col("status").alias("_ist"),
                            F.col("attempts").alias("_iat"))
    out = (reqs.join(decided.select("seq", F.col("outcome").alias("_o"), F.col("eid").alias("_id"),
                                    F.col("type").alias("_ty"), F.col("remind_at").alias("_ra")),
                     "seq", "left")
           .withColumn("outcome", F.coalesce("outcome", "_o"))
           .join(info, F.col("_id") == F.col("_iid"), "left"))
    ok = F.col("outcome") == "ok"
    changed = changed.select(
        F.col("eid").alias("_e"), F.col("type").alias("_n_type"),
        F.col("remind_at").alias("_n_remind_at"), "changed_at")
    new_reminders = _apply(reminders, changed, "id", "_e", {
        "type": F.col("_n_type"), "remind_at": F.col("_n_remind_at"),
        "updated_at": F.col("changed_at")})
    return ({"reminders": new_reminders},
            out.select("seq", "outcome", F.when(ok, F.col("_id")).alias("id"),
                       F.when(ok, F.col("_ty")).alias("type"),
                       F.when(ok, F.col("_ra")).alias("remind_at"),
                       F.when(ok, F.col("_ist")).alias("status"),
                       F.when(ok, F.col("_iat")).alias("attempts")))


def _owned_reminder_requests(api_requests, users, reminders, kind, extra=None):
    reqs = with_known_caller(calls(api_requests, kind), users).withColumn("_rid", uuid_of("target_id"))
    owned = reminders if extra is None else reminders.where(extra)
    owned = owned.select(F.col("id").alias("_or"), F.col("user_id").alias("_ou")).distinct()
    reqs = reqs.join(owned, (F.col("_rid") == F.col("_or")) & (F.col("user_id") == F.col("_ou")), "left")
    reqs = reqs.withColumn("outcome", first_failure([
        (~F.col("known"), "unknown_user"), (F.col("_rid").isNull(), "invalid"),
        (F.col("_or").isNull(), "not_found")]))
    won = first_wins(reqs.where(F.col("outcome") == "ok"), ["_rid"]).select("seq", "first")
    return reqs.join(won, "seq", "left").withColumn(
        "outcome", F.when((F.col("outcome") == "ok") & ~F.col("first"), F.lit("not_found"))
        .otherwise(F.col("outcome")))


def delete_reminders(api_requests: DataFrame, users: DataFrame, reminders: DataFrame):
    """Hard-delete the caller's reminders: (new reminders table, outcomes)."""
    reqs = _owned_reminder_requests(api_requests, users, reminders, "delete_reminder")
    gone = reqs.where(F.col("outcome") == "ok").select(F.col("_rid").alias("_g"),
                                                       F.col("user_id").alias("_gu"))
    new = reminders.join(gone, (F.col("id") == F.col("_g")) & (F.col("user_id") == F.col("_gu")),
                         "left_anti")
    return {"reminders": new}, reqs.select("seq", "outcome")


def cancel_reminders(api_requests: DataFrame, users: DataFrame, reminders: DataFrame):
    """Cancel the caller's pending reminders: (new reminders table, outcomes)."""
    reqs = _owned_reminder_requests(api_requests, users, reminders, "cancel_reminder",
                                    extra=F.col("status") == "pending")
    ok = F.col("outcome") == "ok"
    hits = reqs.where(ok).select(F.col("_rid").alias("_c"), F.col("user_id").alias("_cu"),
                                 F.col("received_at").alias("_at"))
    j = reminders.join(hits, (F.col("id") == F.col("_c")) & (F.col("user_id") == F.col("_cu")), "left")
    hit = F.col("_c").isNotNull() & (F.col("status") == "pending")
    new = j.select(*[F.when(hit, F.lit("cancelled")).otherwise(F.col(c)).alias(c) if c == "status"
                     else F.when(hit, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "updated_at"
                     else F.col(c) for c in reminders.columns])
    return {"reminders": new}, reqs.select("seq", "outcome",
                                           F.when(ok, F.lit("cancelled")).alias("status"))
