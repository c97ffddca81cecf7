"""Integrity audits: the store's keys, NOT NULL rules and owner-scoped foreign keys.

Parquet enforces no constraint, so these jobs report what the database would
have rejected.  Extract copies (exact repeated rows) are not violations and
count once.  Key checks are grouped aggregations with map-side partial
aggregation; foreign-key checks are anti joins, with the owner in the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions.text import rfc3339_micros

# Unique keys of the store: (table, key columns).
KEY_RULES = [
    ("users", ["id"]), ("users", ["username"]), ("users", ["email"]),
    ("tasks", ["id"]), ("tags", ["id"]), ("tags", ["user_id", "name"]),
    ("task_tags", ["task_id", "tag_id"]), ("reminders", ["id"]),
    ("reminders", ["task_id", "user_id", "type", "remind_at"]),
]

# NOT NULL rules that old rows break: (table, column, row key columns).
NOT_NULL_RULES = [("tasks", "due_at", ["id"]), ("task_tags", "user_id", ["task_id", "tag_id"])]


def _as_text(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    if dtype == "timestamp":
        return rfc3339_micros(c)
    return F.col(c).cast("string")


def _distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the distinct rows of ``df``.

    Rows are told apart by a 128-bit fingerprint of all their columns, so long
    texts are read but never shuffled.
    """
    # Hashing skips NULL, so which columns are NULL counts too.
    whole = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    marks = [F.xxhash64(F.lit(seed), *whole).alias(f"mark_{seed}") for seed in range(2)]
    return df.select(*columns, *marks).distinct().select(*columns)


def audit_keys(store: dict) -> DataFrame:
    """Key groups shared by two or more distinct rows, and rows breaking NOT NULL."""
    parts = []
    rules = KEY_RULES + [(table, [column, *key]) for table, column, key in NOT_NULL_RULES]
    distinct = {name: _distinct_rows(df, sorted({c for table, columns in rules if table == name for c in columns}))
                for name, df in store.items()}
    for table, keys in KEY_RULES:
        df = distinct[table]
        groups = df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
        parts.append(groups.select(
            F.lit(table).alias("table_name"), F.lit("+".join(keys)).alias("rule"),
            F.concat_ws("|", *[_as_text(df, k) for k in keys]).alias("key_value"), "rows"))
    for table, column, row_key in NOT_NULL_RULES:
        df = distinct[table]
        parts.append(df.where(F.col(column).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(f"not_null:{column}").alias("rule"),
            F.concat_ws("|", *[_as_text(df, k) for k in row_key]).alias("key_value"),
            F.lit(1).cast("long").alias("rows")).distinct())
    return reduce(DataFrame.unionByName, parts)


def _owner_check(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 composite: bool) -> DataFrame:
    """Rows of ``child`` whose parent is missing or owned by another user.

    Adds ``reason``: ``owner_mismatch`` when the parent id exists only with
    another owner, else ``missing``.  Rows with NULL ``user_id`` are skipped.
    """
    rows = child.where(F.col("user_id").isNotNull())
    if not composite:
        ids = parent.select(F.col(parent_key).alias("_pk")).distinct()
        return (rows.join(ids, F.col(child_key) == F.col("_pk"), "left_anti")
                .withColumn("reason", F.lit("missing")))
    pairs = parent.select(F.col(parent_key).alias("_pk"), F.col("user_id").alias("_pu")).distinct()
    orphans = rows.join(pairs, (F.col(child_key) == F.col("_pk"))
                        & (F.col("user_id") == F.col("_pu")), "left_anti")
    ids = parent.select(F.col(parent_key).alias("_pid")).distinct()
    return (orphans.join(ids, F.col(child_key) == F.col("_pid"), "left")
            .withColumn("reason", F.when(F.col("_pid").isNotNull(), F.lit("owner_mismatch"))
                        .otherwise(F.lit("missing")))
            .drop("_pid"))


# Columns each foreign-key and count rule reads, always with the row's identity
# (id, or task_id and tag_id for links), so removing copies of the projected
# rows equals removing copies of whole rows.
AUDIT_COLUMNS = {
    "users": ["id"],
    "tasks": ["id", "user_id", "due_at"],
    "tags": ["id", "user_id", "name"],
    "task_tags": ["task_id", "tag_id", "user_id", "created_at"],
    "reminders": ["id", "task_id", "user_id", "type", "remind_at"],
}


def _audit_inputs(store: dict) -> dict:
    return {name: store[name].select(*cols).distinct() for name, cols in AUDIT_COLUMNS.items()}


def audit_ownership(store: dict) -> DataFrame:
    """One row per owner-scoped foreign key violation."""
    s = _audit_inputs(store)
    link_key = F.concat_ws("|", F.col("task_id"), F.col("tag_id"))
    checks = [
        ("tasks", "user", _owner_check(s["tasks"], s["users"], "user_id", "id", False), F.col("id")),
        ("tags", "user", _owner_check(s["tags"], s["users"], "user_id", "id", False), F.col("id")),
        ("task_tags", "task", _owner_check(s["task_tags"], s["tasks"], "task_id", "id", True), link_key),
        ("task_tags", "tag", _owner_check(s["task_tags"], s["tags"], "tag_id", "id", True), link_key),
        ("reminders", "task", _owner_check(s["reminders"], s["tasks"], "task_id", "id", True), F.col("id")),
        ("reminders", "user", _owner_check(s["reminders"], s["users"], "user_id", "id", False), F.col("id")),
    ]
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(fk).alias("fk"),
                       key.alias("row_key"), "reason")
             for t, fk, df, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def audit_integrity(store: dict) -> DataFrame:
    """Violations counted per rule; rules without violations are absent."""
    s = _audit_inputs(store)
    user_ids = s["users"].select(F.col("id").alias("_uid")).distinct()
    task_pairs = s["tasks"].select(F.col("id").alias("_tid"), F.col("user_id").alias("_tu")).distinct()
    tag_pairs = s["tags"].select(F.col("id").alias("_gid"), F.col("user_id").alias("_gu")).distinct()

    def count(df: DataFrame, rule: str) -> DataFrame:
        return df.agg(F.count("*").alias("violations")).select(F.lit(rule).alias("rule"),
                                                               "violations")

    def taken(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
        groups = df.groupBy(*keys).count().where(F.col("count") > 1)
        return count(groups, rule)

    links = s["task_tags"]
    parts = [
        count(s["tasks"].where(F.col("due_at").isNull()), "tasks_due_at_null"),
        count(links.where(F.col("user_id").isNull()), "task_tags_user_null"),
        taken(s["tags"].where(F.col("user_id").isNotNull() & F.col("name").isNotNull()),
              ["user_id", "name"], "tags_name_taken"),
        taken(s["reminders"], ["task_id", "user_id", "type", "remind_at"], "reminders_slot_taken"),
        count(s["tasks"].join(user_ids, F.col("user_id") == F.col("_uid"), "left_anti"),
              "tasks_user_missing"),
        count(s["tags"].join(user_ids, F.col("user_id") == F.col("_uid"), "left_anti"),
              "tags_user_missing"),
        count(links.join(task_pairs, (F.col("task_id") == F.col("_tid"))
                         & (F.col("user_id") == F.col("_tu")), "left_anti"),
              "task_tags_task_missing"),
        count(links.join(tag_pairs, (F.col("tag_id") == F.col("_gid"))
                         & (F.col("user_id") == F.col("_gu")), "left_anti"),
              "task_tags_tag_missing"),
        count(s["reminders"].join(task_pairs, (F.col("task_id") == F.col("_tid"))
                                  & (F.col("user_id") == F.col("_tu")), "left_anti"),
              "reminders_task_missing"),
        count(s["reminders"].join(user_ids, F.col("user_id") == F.col("_uid"), "left_anti"),
              "reminders_user_missing"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)
