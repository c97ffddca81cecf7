"""Read calls answered for every request at once: get task, tag, user and reminder.

Each call becomes one row of a requests frame; the answer is a left join from
the requests to the owner-scoped live rows, keyed on the id *and* the caller,
so another user's row is simply not found.  The requests side is small next
to the store tables, and adaptive execution broadcasts it when its measured
size is under the broadcast threshold, else both sides are shuffled on the
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklake.operators.requests import calls, first_failure, uuid_of, with_known_caller
from tasklake.operators.tasks import live


def _live_owned(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Live rows (repeats once) with columns renamed ``prefix + name``."""
    return live(df).select(*[F.col(c).alias(prefix + c) for c in cols]).distinct()


def lookup_tasks(api_requests: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Answer get-task calls with the caller's live task or an outcome."""
    reqs = with_known_caller(calls(api_requests, "get_task"), users).withColumn(
        "_tid", uuid_of("target_id"))
    t = _live_owned(tasks, ["id", "user_id", "title", "status", "priority", "due_at",
                            "created_at"], "t_")
    j = reqs.join(t, (F.col("_tid") == F.col("t_id")) & (F.col("user_id") == F.col("t_user_id")),
                  "left")
    outcome = first_failure([(~F.col("known"), "unknown_user"),
                             (F.col("_tid").isNull(), "invalid"),
                             (F.col("t_id").isNull(), "not_found")])
    ok = outcome == "ok"
    return j.select("seq", outcome.alias("outcome"),
                    *[F.when(ok, F.col("t_" + c)).alias(c)
                      for c in ["title", "status", "priority", "due_at", "created_at"]])


def lookup_tags(api_requests: DataFrame, users: DataFrame, tags: DataFrame) -> DataFrame:
    """Answer get-tag calls with the caller's live tag or an outcome."""
    reqs = with_known_caller(calls(api_requests, "get_tag"), users).withColumn(
        "_gid", uuid_of("target_id"))
    g = _live_owned(tags, ["id", "user_id", "name", "color"], "g_")
    j = reqs.join(g, (F.col("_gid") == F.col("g_id")) & (F.col("user_id") == F.col("g_user_id")),
                  "left")
    outcome = first_failure([(~F.col("known"), "unknown_user"),
                             (F.col("_gid").isNull(), "invalid"),
                             (F.col("g_id").isNull(), "not_found")])
    ok = outcome == "ok"
    return j.select("seq", outcome.alias("outcome"), F.when(ok, F.col("g_name")).alias("name"),
                    F.when(ok, F.col("g_color")).alias("color"))


def list_tags(api_requests: DataFrame, users: DataFrame, tags: DataFrame) -> DataFrame:
    """Answer list-tags calls with every live tag of the caller."""
    reqs = with_known_caller(calls(api_requests, "list_tags"), users)
    g = _live_owned(tags, ["id", "user_id", "name", "color"], "g_")
    j = reqs.join(g, F.col("known") & (F.col("user_id") == F.col("g_user_id")), "left")
    outcome = F.when(F.col("known"), F.lit("ok")).otherwise(F.lit("unknown_user"))
    return j.select("seq", outcome.alias("outcome"), F.col("g_id").alias("tag_id"),
                    F.col("g_name").alias("name"), F.col("g_color").alias("color"))


def lookup_users(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Answer get-user calls with the account's public fields (never the password)."""
    reqs = calls(api_requests, "get_user").withColumn("_uid", uuid_of("target_id"))
    u = users.select(*[F.col(c).alias("u_" + c)
                       for c in ["id", "username", "email", "created_at", "updated_at"]])
    j = reqs.join(u, F.col("_uid") == F.col("u_id"), "left")
    outcome = first_failure([(F.col("_uid").isNull(), "invalid"),
                             (F.col("u_id").isNull(), "not_found")])
    ok = outcome == "ok"
    return j.select("seq", outcome.alias("outcome"),
                    *[F.when(ok, F.col("u_" + c)).alias(c)
                      for c in ["id", "username", "email", "created_at", "updated_at"]])


def lookup_users_by_email(legacy_users: DataFrame, users: DataFrame) -> DataFrame:
    """Each legacy account matched to the current account with the exact same email."""
    u = users.select(F.col("id").alias("user_id"), F.col("email").alias("_email"))
    return (legacy_users.select(F.col("id").alias("legacy_id"), "email")
            .join(u, F.col("email") == F.col("_email"), "left")
            .select("legacy_id", "user_id"))


def _reminders_of_live_tasks(reminders: DataFrame, tasks: DataFrame) -> DataFrame:
    """Reminders whose task (same id and owner) is live."""
    live_keys = live(tasks).select(F.col("id").alias("_ltid"),
                                   F.col("user_id").alias("_luid")).distinct()
    return reminders.join(live_keys, (F.col("task_id") == F.col("_ltid"))
                          & (F.col("user_id") == F.col("_luid")), "left_semi")


def lookup_reminders(api_requests: DataFrame, users: DataFrame, reminders: DataFrame,
                     tasks: DataFrame) -> DataFrame:
    """Answer get-reminder calls: the caller's reminder while its task is live."""
    reqs = with_known_caller(calls(api_requests, "get_reminder"), users).withColumn(
        "_rid", uuid_of("target_id"))
    cols = ["id", "user_id", "task_id", "type", "status", "remind_at", "attempts"]
    r = _reminders_of_live_tasks(reminders, tasks).select(*[F.col(c).alias("r_" + c) for c in cols])
    j = reqs.join(r, (F.col("_rid") == F.col("r_id")) & (F.col("user_id") == F.col("r_user_id")),
                  "left")
    outcome = first_failure([(~F.col("known"), "unknown_user"),
                             (F.col("_rid").isNull(), "invalid"),
                             (F.col("r_id").isNull(), "not_found")])
    ok = outcome == "ok"
    return j.select("seq", outcome.alias("outcome"),
                    *[F.when(ok, F.col("r_" + c)).alias(c)
                      for c in ["task_id", "type", "status", "remind_at", "attempts"]])


def reminders_for_tasks(api_requests: DataFrame, users: DataFrame, reminders: DataFrame,
                        tasks: DataFrame) -> DataFrame:
    """Answer reminders-of-task calls with all reminders of the caller's live task."""
    reqs = with_known_caller(calls(api_requests, "task_reminders"), users).withColumn(
        "_tid", uuid_of("task_id"))
    t = live(tasks).select(F.col("id").alias("t_id"), F.col("user_id").alias("t_user_id")).distinct()
    j = reqs.join(t, (F.col("_tid") == F.col("t_id")) & (F.col("user_id") == F.col("t_user_id")),
                  "left")
    outcome = first_failure([(~F.col("known"), "unknown_user"),
                             (F.col("_tid").isNull(), "invalid"),
                             (F.col("t_id").isNull(), "not_found")])
    j = j.withColumn("outcome", outcome)
    r = reminders.select(F.col("id").alias("reminder_id"), F.col("task_id").alias("_rtask"),
                         F.col("user_id").alias("_ruser"), F.col("type").alias("_rtype"),
                         F.col("status").alias("_rstatus"), F.col("remind_at").alias("_rat"))
    out = j.select("seq", "outcome", "t_id", "t_user_id").join(
        r, (F.col("outcome") == "ok") & (F.col("t_id") == F.col("_rtask"))
        & (F.col("t_user_id") == F.col("_ruser")), "left")
    return out.select("seq", "outcome", "reminder_id", F.col("_rtype").alias("type"),
                      F.col("_rstatus").alias("status"), F.col("_rat").alias("remind_at"))


def select_by_id_set(api_requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks named in bulk id lists; a repeated id gives its row once."""
    from tasklake.functions.text import canonical_uuid, split_id_list
    reqs = (api_requests.where(F.col("kind").isin("delete_tasks", "get_tasks_tags")
                               & F.col("ids").isNotNull())
            .select("seq", F.explode(split_id_list(F.col("ids"))).alias("_item"))
            .select("seq", canonical_uuid(F.col("_item")).alias("task_id"))
            .where(F.col("task_id").isNotNull()).distinct())
    t = tasks.select(F.col("id").alias("_id"), "user_id").distinct()
    return (reqs.join(t, F.col("task_id") == F.col("_id"), "inner")
            .select("seq", "task_id", "user_id"))
