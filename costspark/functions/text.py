"""Text features of the rate model: the feature text and its terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of two or more Unicode letters, numbers (so ² and ³
# count) or underscores.  Java's \w would drop the superscripts.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# A missing description is priced as this text, as the pricing always did.
MISSING_DESCRIPTION = "nan"


def feature_text(description: Column, location: Column) -> Column:
    """Description, one space, location; null when the location is null."""
    return F.concat(F.coalesce(description, F.lit(MISSING_DESCRIPTION)), F.lit(" "), location)


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Words followed by adjacent word pairs joined by one space."""
    return with_pairs(words(text))


def with_pairs(w: Column) -> Column:
    """The words ``w`` of a text, followed by adjacent pairs of them."""
    n_pairs = F.greatest(F.size(w) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(w, 1, n_pairs), F.slice(w, 2, n_pairs),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(w, pairs)


def term_starts(ordered: str) -> Column:
    """Where each run of equal terms begins in the column ``ordered``, an array of sorted terms."""
    first = F.transform(ordered, lambda term, i: F.when((i == 0) | (term != F.get(ordered, i - 1)), i))
    return F.filter(first, lambda i: i.isNotNull())


def run_lengths(ordered: str, starts: str) -> Column:
    """Each distinct term of ``ordered`` with its ``count``: the distance from its start to the next one."""
    return F.transform(starts, lambda start, i: F.struct(
        F.get(ordered, start).alias("term"),
        (F.coalesce(F.get(starts, i + 1), F.size(ordered)) - start).cast("long").alias("count")))


def first_line(text: Column) -> Column:
    """Text before the first newline, untrimmed; empty for null text."""
    return F.substring_index(F.coalesce(text, F.lit("")), "\n", 1)
