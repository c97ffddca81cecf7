"""Words, lines and word shingles of a text column, as Spark expressions.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"

#: Shingle width shared by the near-duplicate and decontamination operators.
SHINGLE_WORDS = 5

#: A broadcast hash table of this many narrow rows stays near 100 MB.
BROADCAST_ROWS = 1_000_000


def without_blanks(text: Column) -> Column:
    """The text with all white space removed."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), BLANKS, text)


def split_words(text: Column) -> Column:
    """The words of a text that is not NULL.

    White space becomes plain spaces first, because splitting on one fixed
    character needs no regular expression.
    """
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS[1:], text)
    return F.array_remove(F.split(spaced, " "), "")


def computed_once(column: Column) -> Column:
    """The same column, out of reach of filter pushdown.

    Spark moves a filter on a derived array below the steps that derive it,
    and would then split a text again for every element.  It leaves filters
    above expressions that number rows.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that every other letter keeps its form."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def windows(items: str, combine) -> Column:
    """``combine`` applied to every window of five array elements; a shorter array is one window."""
    n = F.size(items)
    count = F.when(n >= SHINGLE_WORDS, n - (SHINGLE_WORDS - 1)).otherwise(F.least(n, F.lit(1)))
    return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(n, F.lit(1))), 1, count), combine)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a materialised narrow table, broadcast only if its row count allows it.

    Above ``BROADCAST_ROWS`` Spark shuffles both sides and splits skewed
    partitions, so the result is the same at every size.
    """
    if small.count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)
