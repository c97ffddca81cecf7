"""Saved list-query strings: URL decoding, aliases, enums and time bounds.

A saved query is the raw query string of a task-list call.  These helpers
turn it into typed filter columns with the list call's rules, using only
built-in expressions (higher-order array functions over the decoded pairs), so
parsing runs inside the scan stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasklake.functions.text import canonical_uuid, col_, simple_lower, unicode_trim

DEFAULT_LIMIT = 20
MAX_LIMIT = 100

# Query keys accepted for each filter, first alias wins.
SEARCH_KEYS = ["search", "q"]
BOUND_ALIASES = {
    "created_from": ["created_from", "created_at_from", "createdFrom", "createdAtFrom"],
    "created_to": ["created_to", "created_at_to", "createdTo", "createdAtTo"],
    "due_from": ["due_from", "due_at_from", "dueFrom", "dueAtFrom"],
    "due_to": ["due_to", "due_at_to", "dueTo", "dueAtTo"],
    "completed_from": ["completed_from", "completed_at_from", "completedFrom", "completedAtFrom"],
    "completed_to": ["completed_to", "completed_at_to", "completedTo", "completedAtTo"],
}
RANGE_COLUMNS = ["created", "due", "completed"]

_RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:[.,]\d+)?(?:Z|[+-]\d{2}:\d{2})\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_LIMIT = r"^[+-]?0*([0-9]{1,4})\z"


def query_pairs(query) -> Column:
    """Decoded ``key=value`` pairs in order, as ``array<struct<k, v>>``.

    Empty segments and segments with a semicolon are skipped, a segment
    without ``=`` has an empty value, ``+`` decodes to a space and a pair whose
    key or value has a bad percent escape is skipped.
    """
    segments = F.filter(F.split(col_(query), "&", -1),
                        lambda s: (s != F.lit("")) & ~s.contains(";"))
    pairs = F.transform(segments, lambda s: F.struct(
        F.try_url_decode(F.substring_index(s, "=", 1)).alias("k"),
        F.try_url_decode(F.when(s.contains("="), F.regexp_extract(s, r"(?s)^[^=]*=(.*)$", 1))
                         .otherwise(F.lit(""))).alias("v")))
    return F.filter(pairs, lambda p: p["k"].isNotNull() & p["v"].isNotNull())


def first_value(pairs, key: str) -> Column:
    """The first value given for ``key``, or NULL when the key is absent."""
    return F.try_element_at(F.filter(col_(pairs), lambda p: p["k"] == F.lit(key)), F.lit(1))["v"]


def parse_limit(raw) -> tuple[Column, Column]:
    """(limit, ok): empty or absent means the default; else 1 to 100."""
    raw = col_(raw)
    digits = F.regexp_extract(raw, _LIMIT, 1)
    negative = raw.startswith("-")
    value = F.when(raw.rlike(_LIMIT) & ~negative, digits.cast("int"))
    ok = raw.isNull() | (raw == "") | (value.between(1, MAX_LIMIT))
    limit = F.when(raw.isNull() | (raw == ""), F.lit(DEFAULT_LIMIT)).otherwise(value)
    return F.when(ok, limit), ok


def normalize_status(value) -> Column:
    """Lower-case, trim, ``-`` to ``_``; NULL stays NULL."""
    return F.regexp_replace(simple_lower(unicode_trim(col_(value))), "-", "_")


def normalize_priority(value) -> Column:
    return simple_lower(unicode_trim(col_(value)))


def parse_instant(raw) -> tuple[Column, Column]:
    """(instant, date_only) for RFC 3339 or YYYY-MM-DD text; NULL if neither."""
    raw = col_(raw)
    rfc = F.when(raw.rlike(_RFC3339),
                 F.try_to_timestamp(F.regexp_replace(raw, ",", ".")))
    date_only = raw.rlike(_DATE_ONLY)
    day = F.when(date_only, F.try_to_timestamp(F.concat(raw, F.lit("T00:00:00Z"))))
    return F.coalesce(rfc, day), date_only & day.isNotNull()


def bound_instant(raw, upper: bool) -> Column:
    """A bound's instant; a date-only upper bound covers its whole day."""
    instant, date_only = parse_instant(raw)
    if upper:
        return F.when(date_only, instant + F.expr("INTERVAL 24 HOURS")).otherwise(instant)
    return instant


ALL_KEYS = (["limit", "last_id", "lastId"] + SEARCH_KEYS + ["status", "priority"]
            + [k for keys in BOUND_ALIASES.values() for k in keys])


def value_col(key: str) -> str:
    return f"_v_{key}"


def with_first_values(df, query_col: str = "query", keys=ALL_KEYS):
    """Add one column per query key holding its first value (NULL when absent).

    Every key is looked up once, in its own column, so later expressions only
    reference columns; array lookups inside lambdas are not shared by
    common-subexpression elimination, and repeating them per use is costly.
    """
    df = df.withColumn("_pairs", query_pairs(F.col(query_col)))
    return df.withColumns({value_col(k): first_value(F.col("_pairs"), k) for k in keys})


def first_nonblank_col(keys) -> Column:
    """The first of the keys whose value is non-blank after trimming; trimmed."""
    return F.coalesce(*[F.nullif(unicode_trim(F.col(value_col(k))), F.lit("")) for k in keys])


def cursor_raw_col() -> Column:
    """last_id, or lastId when last_id is absent or empty; untrimmed."""
    last_id = F.col(value_col("last_id"))
    return F.when(F.coalesce(last_id, F.lit("")) != "", last_id).otherwise(
        F.nullif(F.col(value_col("lastId")), F.lit("")))


def with_parsed_filters(df, query_col: str = "query"):
    """Add the typed filter columns and ``error`` to a saved-queries frame.

    ``error`` is the first failing check in the order limit, last_id, status,
    priority, the six bounds, then the three ranges; when it is set, every
    parsed column is NULL.  Each step is its own projection over the columns
    of the step before, so no lookup is evaluated twice.
    """
    df = with_first_values(df, query_col)
    df = df.withColumns({
        "_limit_raw": F.col(value_col("limit")),
        "_cursor_raw": cursor_raw_col(),
        "_search": first_nonblank_col(SEARCH_KEYS),
        "_status": normalize_status(first_nonblank_col(["status"])),
        "_priority": normalize_priority(first_nonblank_col(["priority"])),
        **{f"_raw_{b}": first_nonblank_col(keys) for b, keys in BOUND_ALIASES.items()},
    })
    limit, limit_ok = parse_limit(F.col("_limit_raw"))
    cols = {
        "_limit": limit,
        "_limit_ok": limit_ok,
        "_cursor": canonical_uuid(F.col("_cursor_raw")),
        "_status_ok": F.col("_status").isNull() | F.col("_status").isin("todo", "in_progress", "done"),
        "_priority_ok": F.col("_priority").isNull() | F.col("_priority").isin("low", "medium", "high"),
    }
    for bound in BOUND_ALIASES:
        cols[f"_{bound}"] = bound_instant(F.col(f"_raw_{bound}"), upper=bound.endswith("_to"))
    df = df.withColumns(cols)
    oks = {"_cursor_ok": F.col("_cursor_raw").isNull() | F.col("_cursor").isNotNull()}
    for bound in BOUND_ALIASES:
        oks[f"_{bound}_ok"] = F.col(f"_raw_{bound}").isNull() | F.col(f"_{bound}").isNotNull()
    for c in RANGE_COLUMNS:
        oks[f"_{c}_range_ok"] = (F.col(f"_{c}_from").isNull() | F.col(f"_{c}_to").isNull()
                                 | (F.col(f"_{c}_from") <= F.col(f"_{c}_to")))
    df = df.withColumns(oks)
    checks = [("limit", "_limit_ok"), ("last_id", "_cursor_ok"), ("status", "_status_ok"),
              ("priority", "_priority_ok")]
    checks += [(b, f"_{b}_ok") for b in BOUND_ALIASES]
    checks += [(f"{c}_range", f"_{c}_range_ok") for c in RANGE_COLUMNS]
    error = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        error = F.when(~F.coalesce(F.col(ok), F.lit(False)), F.lit(name)).otherwise(error)
    df = df.withColumn("error", error)
    good = F.col("error").isNull()
    out = {
        "limit": F.when(good, F.col("_limit")),
        "cursor": F.when(good, F.col("_cursor")),
        "search": F.when(good, F.col("_search")),
        "status": F.when(good, F.col("_status")),
        "priority": F.when(good, F.col("_priority")),
    }
    for c in RANGE_COLUMNS:
        out[f"{c}_from"] = F.when(good, F.col(f"_{c}_from"))
        out[f"{c}_before"] = F.when(good, F.col(f"_{c}_to"))
    df = df.withColumns(out)
    return df.drop(*[c for c in df.columns if c.startswith("_")])
