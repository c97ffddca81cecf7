"""Reports over users, tasks and reminders, and what delivery has ahead of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklake.functions.text import derived_uuid, simple_lower, unicode_trim
from tasklake.operators.lookups import _reminders_of_live_tasks
from tasklake.operators.ranking import number_within_groups
from tasklake.operators.reminders import CLAIM_LIMIT, LEASE_MINUTES, NOW, instant
from tasklake.session import cut_lineage

ROUND_SECONDS = 30

#: Claims whose rounds are worked out in one window.
CLAIMS_AT_A_TIME = 100_000


def _open() -> Column:
    """Not done, in whatever spelling; NULL and unknown words are open."""
    return F.coalesce(unicode_trim(simple_lower("status")) != "done", F.lit(True))


def user_activity_summary(users: DataFrame, tasks: DataFrame, reminders: DataFrame, now=NOW) -> DataFrame:
    """Per user: live and deleted tasks, overdue open tasks, and pending reminders of live tasks.

    Every user id of the three tables has a row.  Counts are summed from one
    narrow row per record, so a user with many tasks costs a row per map task.
    """
    tasks = tasks.select("id", "user_id", "status", "due_at", "deleted_at").distinct()
    live = F.col("deleted_at").isNull()
    pending = _reminders_of_live_tasks(reminders.where("status = 'pending'"), tasks)
    counts = {
        "live_tasks": (tasks, live), "deleted_tasks": (tasks, ~live),
        "overdue_tasks": (tasks, live & F.coalesce(F.col("due_at") < instant(now), F.lit(False)) & _open()),
        "pending_reminders": (pending, F.lit(True))}

    def ones(table: DataFrame, user: str = "user_id") -> DataFrame:
        return table.select(F.col(user).alias("user_id"), *[
            (test.cast("long") if source is table else F.lit(0).cast("long")).alias(name)
            for name, (source, test) in counts.items()])

    every = ones(tasks).unionByName(ones(pending)).unionByName(ones(users, "id")).unionByName(ones(reminders))
    return every.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counts])


def completion_curve(tasks: DataFrame, now=NOW) -> DataFrame:
    """Per priority and age in days: tasks that old, those completed then, and the share still open after it.

    A task that was deleted or is still open counts up to that time and then
    leaves, so young tasks do not distort the curve.
    """
    end = F.least("completed_at", "deleted_at", instant(now))
    day = 86_400_000_000
    seen = tasks.select("id", "priority", "created_at", "completed_at", "deleted_at").distinct().where(
        F.col("created_at") <= end).select(
        unicode_trim(simple_lower("priority")).alias("priority"),
        F.floor((F.unix_micros(end) - F.unix_micros("created_at")) / day).cast("int").alias("age_days"),
        F.coalesce(F.col("completed_at") == end, F.lit(False)).cast("long").alias("completed"))
    ages = seen.groupBy("priority", "age_days").agg(F.count("*").alias("n"), F.sum("completed").alias("completed"))
    older = Window.partitionBy("priority").orderBy(F.desc("age_days"))
    younger = Window.partitionBy("priority").orderBy("age_days")
    return (ages.withColumn("at_risk", F.sum("n").over(older)).where("completed > 0")
            .withColumn("open_share", F.product(1 - F.col("completed") / F.col("at_risk")).over(younger))
            .select("priority", "age_days", "at_risk", "completed", "open_share"))


def schedule_task_reminders(users: DataFrame, tasks: DataFrame, reminders: DataFrame, now=NOW) -> tuple[dict, DataFrame]:
    """Due-time reminders for open tasks that lack one: (new reminders table, added rows).

    Ids follow from the slot, so a repeated run names the same reminders.
    """
    n = instant(now)
    due = tasks.where(F.col("deleted_at").isNull() & (F.col("due_at") >= n) & _open()).select(
        F.col("id").alias("task_id"), "user_id", F.col("due_at").alias("remind_at")).distinct()
    known = users.select(F.col("id").alias("user_id")).distinct()
    slots = reminders.where("type = 'due_now'").select("task_id", "user_id", "remind_at").distinct()
    added = due.join(known, "user_id", "left_semi").join(slots, ["task_id", "user_id", "remind_at"], "left_anti")
    none = F.lit(None)
    made = cut_lineage(added.select(
        derived_uuid(F.lit("due_now"), F.col("task_id"), F.unix_micros("remind_at")).alias("id"), "task_id", "user_id",
        F.lit("due_now").alias("type"), F.lit("pending").alias("status"), "remind_at", F.lit(0).alias("attempts"),
        none.cast("string").alias("last_attempt_error"), none.cast("timestamp").alias("sent_at"),
        n.alias("created_at"), n.alias("updated_at")))
    return {"reminders": reminders.unionByName(made)}, made.select("task_id", "user_id", "type", "remind_at", "status")


def forecast_deliveries(reminders: DataFrame, tasks: DataFrame, now=NOW, limit: int = CLAIM_LIMIT,
                        seconds: int = ROUND_SECONDS) -> DataFrame:
    """When each waiting reminder will be claimed, at ``limit`` claims per round.

    In order of time, a reminder is claimed in its own first round or in the
    one after the reminder ``limit`` places before it, whichever is later.
    Along every ``limit``-th reminder that is a running maximum, which is
    taken in blocks and carried from block to block, so no window holds a
    whole queue.
    """
    n = instant(now)
    lease = n - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(LEASE_MINUTES))
    waiting = reminders.where((F.col("status") == "pending") | ((F.col("status") == "processing") & (F.col("updated_at") < lease)))
    queue = _reminders_of_live_tasks(waiting, tasks).select("id", "remind_at").distinct()
    placed = number_within_groups(queue, [], [F.col("remind_at").asc(), F.col("id").asc()], name="place")
    place = F.col("place") - 1
    own = F.greatest(F.ceil((F.unix_micros("remind_at") - F.unix_micros(n)) / (seconds * 1_000_000)), F.lit(0))
    placed = placed.withColumns({"lane": place % limit, "step": F.floor(place / limit)}).withColumns({
        "block": F.floor(F.col("step") / CLAIMS_AT_A_TIME), "wait": own - F.col("step")})
    blocks = placed.groupBy("lane", "block").agg(F.max("wait").alias("most"))
    before = Window.partitionBy("lane").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("lane", "block", F.max("most").over(before).alias("carried"))
    inside = Window.partitionBy("lane", "block").orderBy("step")
    rounds = F.greatest(F.max("wait").over(inside), "carried") + F.col("step")
    return placed.join(carried, ["lane", "block"]).select(
        "id", "remind_at", F.timestamp_micros(F.unix_micros(n) + rounds * seconds * 1_000_000).alias("claimed_at"))
