"""Input rules of the write calls and the cleaning of request values.

Every rule is a Column expression evaluated in one pass over the request log;
a request collects the names of all the rules it breaks, so bad rows become
data (an outcome or a rule list) rather than job failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions import querystring as qs
from tasklake.functions.text import (canonical_uuid, derived_uuid, is_blank, simple_lower,
                                     split_id_list, unicode_trim)
from tasklake.operators.requests import calls

# Longest stored text per column, from the store's column types.
MAX_LEN = {"username": 255, "email": 255, "password": 255, "name": 255, "color": 50}

# local@domain: one @, a non-empty local part without white space and a
# dotted domain.
_EMAIL = r"^[^@\p{IsWhite_Space}]+@[^@\p{IsWhite_Space}.]+(\.[^@\p{IsWhite_Space}.]+)+\z"

WRITE_KINDS = ["insert_user", "update_user", "insert_task", "patch_task", "insert_tag",
               "patch_tag", "insert_reminder", "patch_reminder"]


def email_ok(c) -> Column:
    return F.coalesce(F.col(c).rlike(_EMAIL) if isinstance(c, str) else c.rlike(_EMAIL),
                      F.lit(False))


def too_long(c: str) -> Column:
    return F.coalesce(F.length(F.col(c)) > MAX_LEN[c], F.lit(False))


def _rules(kind: str) -> list[tuple[str, Column]]:
    """(rule name, broken) pairs of one kind."""
    def required(c):
        return (f"{c}_required", is_blank(c) if c not in ("due_at", "remind_at")
                else F.col(c).isNull())

    def present(c):
        return ~is_blank(c)

    rules: list[tuple[str, Column]] = []
    if kind in ("insert_user", "update_user"):
        for c in ("username", "email", "password"):
            rules.append(required(c))
            rules.append((f"{c}_too_long", present(c) & too_long(c)))
        rules.append(("email_format", present("email") & ~email_ok("email")))
    elif kind == "insert_task":
        rules += [required("title"), required("description"), required("due_at")]
        rules.append(("priority_domain", F.col("priority").isNotNull()
                      & ~F.col("priority").isin("low", "medium", "high")))
    elif kind == "patch_task":
        rules.append(("priority_domain", F.col("priority").isNotNull()
                      & ~F.col("priority").isin("low", "medium", "high")))
    elif kind == "insert_tag":
        rules += [required("name"), required("color")]
        rules += [("name_too_long", too_long("name")), ("color_too_long", too_long("color"))]
    elif kind == "patch_tag":
        rules += [("name_too_long", too_long("name")), ("color_too_long", too_long("color"))]
    elif kind == "insert_reminder":
        rules.append(required("task_id"))
        rules.append(("task_id_format", present("task_id") & canonical_uuid("task_id").isNull()))
        rules.append(required("type"))
        rules.append(("type_domain", present("type") & ~F.col("type").isin("before_due", "due_now")))
        rules.append(required("remind_at"))
    elif kind == "patch_reminder":
        rules.append(("type_domain", present("type") & ~F.col("type").isin("before_due", "due_now")))
    return rules


def broken_rules() -> Column:
    """Sorted names of the rules a request breaks, by its kind."""
    out = F.array().cast("array<string>")
    for kind in reversed(WRITE_KINDS):
        names = [F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in _rules(kind)]
        arr = F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))) if names \
            else F.array().cast("array<string>")
        out = F.when(F.col("kind") == kind, arr).otherwise(out)
    return out


def validate_records(api_requests: DataFrame) -> DataFrame:
    """Write calls split into valid and rejected, with every broken rule named."""
    reqs = calls(api_requests, *WRITE_KINDS).withColumn("broken", broken_rules())
    return reqs.select("seq", "kind", (F.size("broken") == 0).alias("valid"), "broken")


def reject_past_times(api_requests: DataFrame) -> DataFrame:
    """Write calls whose supplied due or reminder time is before their arrival."""
    reqs = calls(api_requests, "insert_task", "patch_task", "insert_reminder", "patch_reminder")
    supplied = F.when(F.col("kind").isin("insert_task", "patch_task"), F.col("due_at")).otherwise(
        F.col("remind_at"))
    return (reqs.withColumn("supplied", supplied).where(F.col("supplied").isNotNull())
            .select("seq", "kind", "supplied",
                    (F.col("supplied") < F.col("received_at")).alias("past")))


def stored_tag_name(c) -> Column:
    """A tag name as stored: simple lower-case mapping, then Unicode trim."""
    return unicode_trim(simple_lower(c))


def normalize_tag_names(api_requests: DataFrame) -> DataFrame:
    """Requested tag names normalised the way they are stored."""
    reqs = calls(api_requests, "insert_tag", "patch_tag").where(F.col("name").isNotNull())
    return reqs.select("seq", stored_tag_name(F.col("name")).alias("name_normalized"))


def id_list(c) -> tuple[Column, Column]:
    """(valid, canonical ids in first-seen order without repeats) of an id list."""
    items = split_id_list(F.col(c) if isinstance(c, str) else c)
    canon = F.transform(items, lambda x: canonical_uuid(x))
    raw = F.col(c) if isinstance(c, str) else c
    valid = (raw.isNotNull() & (raw != "")
             & F.coalesce(F.forall(canon, lambda x: x.isNotNull()), F.lit(False)))
    return valid, F.when(valid, F.array_distinct(canon))


def normalize_id_lists(api_requests: DataFrame) -> DataFrame:
    """Bulk id lists split, canonicalised and de-duplicated; one bad id rejects all."""
    reqs = calls(api_requests, "delete_tasks", "get_tasks_tags")
    valid, ids = id_list("ids")
    return reqs.select("seq", valid.alias("valid"), ids.alias("id_list"))


def normalize_enums(list_queries: DataFrame) -> DataFrame:
    """Status and priority of saved queries, normalised and checked."""
    q = qs.with_first_values(list_queries.select("filter_id", "query"),
                             keys=["status", "priority"])
    has_key = F.col(qs.value_col("status")).isNotNull() | F.col(qs.value_col("priority")).isNotNull()
    q = q.where(has_key).withColumns({
        "status": qs.normalize_status(qs.first_nonblank_col(["status"])),
        "priority": qs.normalize_priority(qs.first_nonblank_col(["priority"]))})
    return q.select(
        "filter_id", "status", "priority",
        (F.col("status").isNull() | F.col("status").isin("todo", "in_progress", "done"))
        .alias("status_ok"),
        (F.col("priority").isNull() | F.col("priority").isin("low", "medium", "high"))
        .alias("priority_ok"))


def normalize_time_bounds(list_queries: DataFrame) -> DataFrame:
    """Every given time bound of saved queries as an instant, with format and range checks."""
    keys = [k for aliases in qs.BOUND_ALIASES.values() for k in aliases]
    q = qs.with_first_values(list_queries.select("filter_id", "query"), keys=keys)
    q = q.withColumns({f"_raw_{b}": qs.first_nonblank_col(aliases)
                       for b, aliases in qs.BOUND_ALIASES.items()})
    q = q.withColumns({f"_at_{b}": qs.bound_instant(F.col(f"_raw_{b}"), upper=b.endswith("_to"))
                       for b in qs.BOUND_ALIASES})
    q = q.withColumns({f"_range_{c}": F.col(f"_at_{c}_from").isNull() | F.col(f"_at_{c}_to").isNull()
                       | (F.col(f"_at_{c}_from") <= F.col(f"_at_{c}_to"))
                       for c in qs.RANGE_COLUMNS})
    entries = F.array(*[F.struct(F.lit(b).alias("bound"), F.col(f"_raw_{b}").alias("raw"),
                                 F.col(f"_at_{b}").alias("instant"),
                                 F.col(f"_range_{b.rsplit('_', 1)[0]}").alias("range_ok"))
                        for b in qs.BOUND_ALIASES])
    rows = q.select("filter_id", F.explode(entries).alias("e")).where(F.col("e.raw").isNotNull())
    return rows.select("filter_id", F.col("e.bound").alias("bound"), F.col("e.raw").alias("raw"),
                       F.col("e.instant").alias("instant"),
                       F.col("e.instant").isNotNull().alias("ok"),
                       F.col("e.range_ok").alias("range_ok"))


INSERT_TARGETS = {"insert_user": "users", "insert_task": "tasks", "insert_tag": "tags",
                  "insert_reminder": "reminders"}


def assign_row_defaults(api_requests: DataFrame, existing: dict) -> DataFrame:
    """A fresh id and audit timestamps for every insert request.

    Ids hash (table, seq, received_at), so a rerun gives the same ids.  An id
    that happens to equal an existing one in its table is re-hashed with a
    salt; the check is an anti join against the target table's ids.
    """
    reqs = calls(api_requests, *INSERT_TARGETS).select("seq", "kind", "received_at")
    target = F.lit(None).cast("string")
    for kind, table in INSERT_TARGETS.items():
        target = F.when(F.col("kind") == kind, F.lit(table)).otherwise(target)
    reqs = reqs.withColumn("target_table", target)
    ids = [df.select(F.lit(t).alias("_t"), F.col("id").alias("_x")) for t, df in existing.items()]
    taken = ids[0]
    for d in ids[1:]:
        taken = taken.unionByName(d)
    taken = taken.distinct()
    cand = reqs.withColumn("new_id", derived_uuid(F.col("target_table"), F.col("seq"),
                                                  F.unix_micros("received_at")))
    clash = cand.join(taken, (F.col("target_table") == F.col("_t"))
                      & (F.col("new_id") == F.col("_x")), "left")
    fixed = clash.withColumn("new_id", F.when(F.col("_x").isNotNull(), derived_uuid(
        F.col("target_table"), F.col("seq"), F.unix_micros("received_at"), F.lit("rehash")))
        .otherwise(F.col("new_id")))
    return fixed.select("seq", "target_table", "new_id",
                        F.col("received_at").alias("created_at"),
                        F.col("received_at").alias("updated_at"))
