"""Column expressions for the service's text rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (the White_Space property), the
# characters that the service trims.
_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Hex UUID text in the standard forms: 36 characters with hyphens, the same in
# braces, with a case-insensitive urn:uuid: prefix, or 32 bare hex digits.
_UUID_FORMS = (
    r"^(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    r"|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}"
    r"|(?i:urn:uuid:)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    r"|[0-9a-fA-F]{32})\z"
)

# In a LIKE pattern, a backslash escapes the next character.  Spark only
# accepts escapes of %, _ and the backslash itself, so any other escaped
# character is replaced by the character alone, which has the same meaning.
_LIKE_ESCAPES = r"(?s)(\\[\\%_])|\\(.)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    return F.regexp_replace(col_(c), _OUTER_WHITE_SPACE, "")


def simple_lower(c) -> Column:
    """Lower-case one character for one (Unicode simple case mapping).

    Spark's ``lower`` applies the full mapping, under which dotted capital I
    becomes two characters and a word-final capital sigma becomes final sigma.
    Mapping those two first gives the simple mapping for every character.
    """
    return F.lower(F.translate(col_(c), "İΣ", "iσ"))


def is_blank(c) -> Column:
    """NULL or empty."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def canonical_uuid(c) -> Column:
    """Lower-case hyphenated UUID text, or NULL when ``c`` is not a UUID."""
    c = col_(c)
    hexdigits = F.lower(F.regexp_replace(
        F.regexp_replace(c, r"^(?i:urn:uuid:)", ""), r"[{}\-]", ""))
    canonical = F.concat_ws(
        "-",
        F.substring(hexdigits, 1, 8), F.substring(hexdigits, 9, 4),
        F.substring(hexdigits, 13, 4), F.substring(hexdigits, 17, 4),
        F.substring(hexdigits, 21, 12))
    return F.when(c.rlike(_UUID_FORMS), canonical)


def search_pattern(term) -> Column:
    """LIKE pattern for a search term: ``%term%``, lower-cased.

    ``%`` and ``_`` in the term stay wildcards and a backslash escapes the
    next character, as in the service's unescaped ILIKE.
    """
    pattern = F.concat(F.lit("%"), col_(term), F.lit("%"))
    return simple_lower(F.regexp_replace(pattern, _LIKE_ESCAPES, "$1$2"))


def search_text(title, description) -> Column:
    """The text a search term is matched against: title, a space, description, lower-cased."""
    return simple_lower(F.concat(col_(title), F.lit(" "), col_(description)))


def term_matches(text, term) -> Column:
    """A lower-cased search text matched by a term.

    A term without ``%``, ``_`` or a backslash is a plain substring test, which
    needs no pattern; others go through LIKE.
    """
    term = col_(term)
    plain = ~term.rlike(r"[%_\\]")
    return F.when(plain, F.contains(col_(text), simple_lower(term))).otherwise(
        F.like(col_(text), search_pattern(term)))


def matches_search(title, description, term) -> Column:
    """Title, a space and description matched case-insensitively by the term."""
    return term_matches(search_text(title, description), term)


def utc_seconds(ts) -> Column:
    """UTC time as yyyy-MM-ddTHH:mm:ss in every session time zone, fraction cut off."""
    seconds = F.floor(F.unix_micros(col_(ts)) / 1_000_000)
    of_day = F.pmod(seconds, F.lit(86_400))
    parts = [F.lpad(F.floor(part).cast("string"), 2, "0") for part in (of_day / 3600, of_day % 3600 / 60, of_day % 60)]
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).cast("string")
    return F.concat(day, F.lit("T"), F.concat_ws(":", *parts))


def _micros(ts) -> Column:
    return F.lpad(F.pmod(F.unix_micros(col_(ts)), F.lit(1_000_000)).cast("string"), 6, "0")


def rfc3339(ts) -> Column:
    """UTC RFC 3339 text ending in Z; the fraction only when non-zero.

    Trailing zeros of the fraction are dropped, as the service's encoder does.
    """
    fraction = F.regexp_replace(_micros(ts), "0+$", "")
    return F.concat(utc_seconds(ts), F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""), F.lit("Z"))


def rfc3339_micros(ts) -> Column:
    """UTC RFC 3339 text with all six digits of the fraction."""
    return F.concat(utc_seconds(ts), F.lit("."), _micros(ts), F.lit("Z"))


def rfc3339_seconds(ts) -> Column:
    """UTC time as yyyy-MM-ddTHH:mm:ssZ, fraction cut off."""
    return F.concat(utc_seconds(ts), F.lit("Z"))


def split_id_list(c) -> Column:
    """A comma-separated id list as an array of trimmed items."""
    return F.transform(F.split(col_(c), ",", -1), lambda x: unicode_trim(x))


def derived_uuid(*parts) -> Column:
    """A deterministic UUID (version 8 layout) hashed from the given columns.

    Pass times as numbers: their text depends on the session time zone.
    """
    h = F.sha2(F.concat_ws("\u0001", *[col_(p).cast("string") for p in parts]), 256)
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-8"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12))
