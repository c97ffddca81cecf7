"""Preparing API request logs: one row per call, caller check, outcome codes.

The request log is processed as a table: every call of a kind at once.  A
retransmitted call repeats its ``seq`` with identical values, so one row per
``seq`` is kept.  Outcome codes replace the service's errors:

``ok``, ``invalid``, ``unknown_user``, ``not_found``, ``conflict`` and
``invalid_cursor``; another user's row is always ``not_found``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions.text import canonical_uuid

OUTCOMES = ["ok", "invalid", "unknown_user", "not_found", "conflict", "invalid_cursor"]


def calls(api_requests: DataFrame, *kinds: str) -> DataFrame:
    """Calls of the given kinds, one row per ``seq``.

    Rows with the same ``seq`` are retransmitted copies, so keeping one per
    ``seq`` equals removing exact repeats; unlike a whole-row distinct it lets
    the scan read only the columns the caller goes on to use.
    """
    return api_requests.where(F.col("kind").isin(*kinds)).dropDuplicates(["seq"])


def with_known_caller(reqs: DataFrame, users: DataFrame, col: str = "user_id") -> DataFrame:
    """Add ``known``: the caller's ``user_id`` is an id of ``users``.

    User ids are unique, so the left join keeps one row per call.
    """
    ids = users.select(F.col("id").alias("_known_id"))
    return (reqs.join(ids, F.col(col) == F.col("_known_id"), "left")
            .withColumn("known", F.col("_known_id").isNotNull())
            .drop("_known_id"))


def first_failure(checks: list[tuple[Column, str]], default: str = "ok") -> Column:
    """The code of the first failing check (condition true), else ``default``."""
    out = F.lit(default)
    for failed, code in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def uuid_of(col: str) -> Column:
    return canonical_uuid(F.col(col))


def resolve_owners(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct call with ``known``: its caller is an existing user."""
    reqs = api_requests.select("seq", "kind", "user_id").dropDuplicates(["seq"])
    return with_known_caller(reqs, users).select("seq", "kind", "known")
