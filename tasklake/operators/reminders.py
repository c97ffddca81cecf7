"""The reminder queue: what is due, the next claim batch, and recording sends.

A reminder is *claimable* at ``now`` when ``remind_at <= now``, its task (same
id and owner) is live, and it is pending, or processing with a lease older
than ``lease`` (strictly).  There is no lower bound on ``remind_at``: an
overdue reminder is due however late.  Task status, ``due_at`` and attempts
do not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklake.operators.lookups import _reminders_of_live_tasks

NOW = "2026-07-01T00:00:00Z"
LEASE_MINUTES = 10
CLAIM_LIMIT = 25
MAX_ATTEMPTS = 3


def instant(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.lit(value).cast("timestamp")


def claimable_predicate(now, lease_minutes: int = LEASE_MINUTES) -> Column:
    n = instant(now)
    lease_start = n - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lease_minutes))
    return (F.col("remind_at") <= n) & (
        (F.col("status") == "pending")
        | ((F.col("status") == "processing") & (F.col("updated_at") < lease_start)))


def due_reminders(reminders: DataFrame, tasks: DataFrame, now=NOW,
                  lease_minutes: int = LEASE_MINUTES) -> DataFrame:
    """Every reminder a delivery round may claim at ``now``, all columns."""
    due = reminders.where(claimable_predicate(now, lease_minutes))
    return _reminders_of_live_tasks(due, tasks)


def oldest_due(reminders: DataFrame, tasks: DataFrame, now=NOW, k: int = CLAIM_LIMIT,
               lease_minutes: int = LEASE_MINUTES) -> DataFrame:
    """The ``k`` claimable reminders with the earliest ``remind_at`` (ties by id).

    A global top-k: each map task keeps its own best ``k`` rows, so only
    ``k`` rows per task cross the network (``TakeOrderedAndProject``).
    """
    due = due_reminders(reminders, tasks, now, lease_minutes)
    top = due.orderBy(F.col("remind_at").asc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("remind_at").asc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "id", "remind_at")


def claim_due(reminders: DataFrame, tasks: DataFrame, now=NOW, limit: int | None = CLAIM_LIMIT,
              lease_minutes: int = LEASE_MINUTES) -> tuple[DataFrame, DataFrame]:
    """Claim the next batch: (new reminders table, claimed rows after the claim).

    The claimed rows become processing, gain one attempt (no cap) and start a
    new lease at ``now``.  ``limit=None`` claims every claimable row with no
    sort at all.
    """
    due = due_reminders(reminders, tasks, now, lease_minutes)
    if limit is not None:
        due = due.orderBy(F.col("remind_at").asc(), F.col("id").asc()).limit(limit)
    claimed_ids = due.select(F.col("id").alias("_claimed")).distinct()
    n = instant(now)
    marked = reminders.join(claimed_ids, F.col("id") == F.col("_claimed"), "left")
    hit = F.col("_claimed").isNotNull()
    updated = marked.select(
        *[F.when(hit, F.lit("processing")).otherwise(F.col("status")).alias(c) if c == "status"
          else F.when(hit, F.col("attempts") + 1).otherwise(F.col("attempts")).alias(c)
          if c == "attempts"
          else F.when(hit, n).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
          else F.col(c)
          for c in reminders.columns],
        hit.alias("_hit"))
    table = updated.drop("_hit")
    claimed = updated.where(F.col("_hit")).select("id", "status", "attempts", "updated_at",
                                                  "remind_at")
    return table, claimed


def _first_report(results: DataFrame) -> DataFrame:
    """Flag each reminder's first report (by reported_at, then result_id) with ``_n = 1``.

    The first report is a grouped min_by (partial aggregation before the
    shuffle), so a reminder with very many reports costs one row per task.
    """
    first = results.groupBy(F.col("reminder_id").alias("_frid")).agg(
        F.min_by("result_id", F.struct("reported_at", "result_id")).alias("_first"))
    return (results.join(first, F.col("reminder_id") == F.col("_frid"), "left")
            .withColumn("_n", F.when(F.col("result_id") == F.col("_first"), 1).otherwise(2))
            .drop("_frid", "_first"))


def _apply_reports(results: DataFrame, reminders: DataFrame, success: bool):
    """Shared work of mark_sent and mark_failed.

    The first report of a reminder applies when the reminder is processing in
    the input; every other report is ``not_found``.
    """
    reports = _first_report(results)
    proc = reminders.where(F.col("status") == "processing").select(
        F.col("id").alias("_pid"), F.col("attempts").alias("_attempts"))
    j = reports.join(proc, (F.col("reminder_id") == F.col("_pid")) & (F.col("_n") == 1), "left")
    j = j.withColumn("outcome", F.when(F.col("_pid").isNotNull(), F.lit("ok"))
                     .otherwise(F.lit("not_found")))
    applied = j.where(F.col("outcome") == "ok").select(
        F.col("reminder_id").alias("_aid"), F.col("error").alias("_err"),
        F.col("reported_at").alias("_at"), "_attempts")
    r = reminders.join(applied, F.col("id") == F.col("_aid"), "left")
    hit = F.col("_aid").isNotNull()
    if success:
        new_status = F.lit("sent")
        changes = {"status": new_status, "sent_at": F.col("_at"), "updated_at": F.col("_at")}
    else:
        new_status = F.when(F.col("attempts") >= MAX_ATTEMPTS, F.lit("failed")).otherwise(
            F.lit("pending"))
        changes = {"status": new_status, "last_attempt_error": F.col("_err"),
                   "updated_at": F.col("_at")}
    table = r.select(*[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes
                       else F.col(c) for c in reminders.columns])
    return j, table


def mark_sent(send_results: DataFrame, reminders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Success reports: (new reminders table, one outcome per report)."""
    ok_reports = send_results.where(F.col("error").isNull())
    j, table = _apply_reports(ok_reports, reminders, success=True)
    out = j.select("result_id", "reminder_id", "outcome",
                   F.when(F.col("outcome") == "ok", F.col("reported_at")).alias("sent_at"))
    return table, out


def mark_failed(send_results: DataFrame, reminders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failure reports: (new reminders table, one outcome per report)."""
    failed = send_results.where(F.col("error").isNotNull())
    j, table = _apply_reports(failed, reminders, success=False)
    ok = F.col("outcome") == "ok"
    status = F.when(F.col("_attempts") >= MAX_ATTEMPTS, F.lit("failed")).otherwise(F.lit("pending"))
    out = j.select("result_id", "reminder_id", "outcome", F.when(ok, status).alias("status"),
                   F.when(ok, F.col("error")).alias("last_attempt_error"))
    return table, out


def sendable_reminders(send_results: DataFrame, reminders: DataFrame,
                       tasks: DataFrame) -> DataFrame:
    """Reported ids re-checked: still processing and the task still live."""
    ids = send_results.select("reminder_id").distinct()
    ok = _reminders_of_live_tasks(reminders.where(F.col("status") == "processing"), tasks)
    ok = ok.select(F.col("id").alias("_sid")).distinct()
    return (ids.join(ok, F.col("reminder_id") == F.col("_sid"), "left")
            .select("reminder_id", F.col("_sid").isNotNull().alias("sendable")))


def duplicate_reminder_slots(reminders: DataFrame) -> DataFrame:
    """Slots (task_id, user_id, type, remind_at) held by two or more rows."""
    slot = ["task_id", "user_id", "type", "remind_at"]
    return (reminders.groupBy(*slot).agg(F.count("*").alias("holders"))
            .where(F.col("holders") > 1))


def delivery_lag_quantiles(reminders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery lag (seconds) per reminder type.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, so a type with most of the rows costs no more memory than a
    small one.  Relative rank error is about ``1 / accuracy``.
    """
    sent = reminders.where((F.col("status") == "sent") & F.col("sent_at").isNotNull())
    lag = (F.unix_micros("sent_at") - F.unix_micros("remind_at")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    agg = sent.groupBy("type").agg(F.count("*").alias("sent"), q.alias("_q"))
    return agg.select("type", "sent", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
