"""Paging jobs against a brute-force walk over the task rows, and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pyarrow as pa
import pytest
from tests import sequential_model as model
from tests.helpers import tasks as task_frame, ts, uid, utc_naive

MIN = dt.datetime.min


def like_regex(term: str) -> re.Pattern:
    """The LIKE pattern %term% as a regex: backslash escapes, % any run, _ one char."""
    out, i, pattern = [], 0, "%" + term + "%"
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.S)


def order_key(t):
    # created_at DESC with NULL first, then id DESC.
    c = t["created_at"]
    return (0 if c is None else 1, -(c - MIN).total_seconds() if c else 0, [-ord(x) for x in t["id"]])


def candidates(f, live):
    out = []
    term = f["search"] or ""
    rx = like_regex(model.lower(term)) if term else None
    for t in live:
        if t["user_id"] != f["user_id"]:
            continue
        if rx and not rx.fullmatch(model.lower(t["title"] + " " + t["description"])):
            continue
        if f["status"] is not None and t["status"] != f["status"]:
            continue
        if f["priority"] is not None and t["priority"] != f["priority"]:
            continue
        ok = True
        for col, lo, hi in (("created_at", "created_from", "created_before"),
                            ("due_at", "due_from", "due_before"),
                            ("completed_at", "completed_from", "completed_before")):
            v = t[col]
            if f[lo] is not None and (v is None or v < f[lo]):
                ok = False
            if f[hi] is not None and (v is None or v >= f[hi]):
                ok = False
        if ok:
            out.append(t)
    return sorted(out, key=order_key)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_upper_bound_is_exclusive(spark):
    rows = [{"id": uid(1), "user_id": uid(100), "title": "t", "description": "d",
             "due_at": ts("2026-05-31T23:59:59Z")}]
    t = task_frame(spark, rows)
    from tasklake.operators.tasks import filter_time_ranges
    assert filter_time_ranges(t, due_before="2026-06-01T00:00:00Z").count() == 1
    assert filter_time_ranges(t, due_before="2026-05-31T23:59:59Z").count() == 0


def _three_days_and_saved(spark, queries):
    tasks = task_frame(spark, [{"id": uid(i), "user_id": uid(9), "title": f"t{i}", "description": "d",
                                "created_at": ts(f"2026-01-0{i}T00:00:00")}
                               for i in (1, 2, 3)])
    return spark.createDataFrame([(i, uid(9), q) for i, q in enumerate(queries)], "filter_id long, user_id string, query string"), tasks
