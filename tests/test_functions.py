"""Text rules, UUID parsing, search patterns and saved-query parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tasklake.functions import text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_unicode_trim_removes_all_outer_white_space(spark):
    assert one(spark, text.unicode_trim, " \t work  \n") == "work"
    assert one(spark, text.unicode_trim, "  a  b  ") == "a  b"
    assert one(spark, text.unicode_trim, "   ") == ""


def test_simple_lower_maps_one_character_to_one(spark):
    assert one(spark, text.simple_lower, "İSTANBUL") == "istanbul"
    assert one(spark, text.simple_lower, "ΟΔΟΣ") == "οδοσ"
    assert one(spark, text.simple_lower, "Café") == "café"


def test_canonical_uuid_accepts_standard_forms(spark):
    want = "6ba7b810-9dad-11d1-80b4-00c04fd430c8"
    for form in ["6ba7b810-9dad-11d1-80b4-00c04fd430c8", "6BA7B810-9DAD-11D1-80B4-00C04FD430C8",
                 "{6ba7b810-9dad-11d1-80b4-00c04fd430c8}", "urn:uuid:6ba7b810-9dad-11d1-80b4-00c04fd430c8",
                 "URN:UUID:6ba7b810-9dad-11d1-80b4-00c04fd430c8", "6ba7b8109dad11d180b400c04fd430c8"]:
        assert one(spark, text.canonical_uuid, form) == want, form
    for bad in ["", "not-a-uuid", "6ba7b810-9dad-11d1-80b4-00c04fd430c", " 6ba7b810-9dad-11d1-80b4-00c04fd430c8",
                "6ba7b810x9dad-11d1-80b4-00c04fd430c8", "{6ba7b8109dad11d180b400c04fd430c8}"]:
        assert one(spark, text.canonical_uuid, bad) is None, bad


def test_search_matches_like_the_service(spark):
    df = spark.createDataFrame([("Pay rent", "Transfer funds")], "title string, description string")

    def hit(term):
        return df.where(text.matches_search("title", "description", F.lit(term))).count() == 1

    # % and _ are wildcards, case does not matter, a match may span title and description.
    for term in ["RENT tr", "p_y", "pay%funds", "\\rent", "rent t"]:
        assert hit(term), term
    for term in ["rent__tr", "pay\\%", "xyz"]:
        assert not hit(term), term


def test_search_escapes_make_wildcards_literal(spark):
    df = spark.createDataFrame([("50% off", ""), ("500 off", "")], "title string, description string")
    got = df.where(text.matches_search("title", "description", F.lit("50\\%"))).collect()
    assert [r.title for r in got] == ["50% off"]


def test_rfc3339_drops_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 8, 15, 0, 500000, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2026, 6, 30, 8, 15, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = [r[0] for r in df.select(text.rfc3339("t")).collect()]
    assert got == ["2026-06-30T08:15:00.5Z", "2026-06-30T08:15:00Z"]
    got = [r[0] for r in df.select(text.rfc3339_seconds("t")).collect()]
    assert got == ["2026-06-30T08:15:00Z", "2026-06-30T08:15:00Z"]


def utc(text_value):
    return dt.datetime.fromisoformat(text_value)


def test_times_do_not_depend_on_the_session_zone(spark):
    from tasklake.functions import querystring
    row = spark.createDataFrame([("2026-07-01T08:15:00.5Z", "2026-07-01")], "t string, day string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        at = F.col("t").cast("timestamp")
        got = row.select(text.rfc3339(at), text.rfc3339_seconds(at), text.rfc3339_micros(at), text.rfc3339(F.lit(None).cast("timestamp")),
                         text.rfc3339(querystring.bound_instant("day", upper=True))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == ("2026-07-01T08:15:00.5Z", "2026-07-01T08:15:00Z", "2026-07-01T08:15:00.500000Z", None, "2026-07-02T00:00:00Z")
