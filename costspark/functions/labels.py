"""Business labels: budget categories, confidence labels and report texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that put a line in a budget category.  Finish items are the visible
# ones a client notices; low-visibility items are structure and groundwork.
FINISH_KEYWORDS = ("paint", "tile", "ceiling", "door", "window", "kitchen", "finish")
LOW_VISIBILITY_KEYWORDS = ("excavation", "concrete", "hardcore", "backfill", "foundation", "steel")

FINISH = "Finish"
LOW_VISIBILITY = "LowVisibility"
STANDARD = "Standard"
CATEGORIES = (FINISH, LOW_VISIBILITY, STANDARD)

# Confidence labels of a priced line and of a quote.
LOW_CONFIDENCE_STATUS = "⚠️ LOW CONFIDENCE - Verify Rate"
OK_STATUS = "✅ OK"
LOW_CONFIDENCE_BELOW = 0.5
HIGH_TRUST, MEDIUM, LOW_DATA = "High Trust", "Medium", "Low Data"
HIGH_TRUST_FROM = 0.8
MEDIUM_FROM = 0.5

CURRENCY = "KES"


def _contains_any(text: Column, keywords) -> Column:
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | text.contains(kw)
    return cond


def keyword_category(description: Column, finish=FINISH_KEYWORDS,
                     low_visibility=LOW_VISIBILITY_KEYWORDS) -> Column:
    """Finish, else LowVisibility, else Standard, by case-insensitive substrings."""
    text = F.lower(F.coalesce(description, F.lit("")))
    return (F.when(_contains_any(text, finish), F.lit(FINISH))
            .when(_contains_any(text, low_visibility), F.lit(LOW_VISIBILITY))
            .otherwise(F.lit(STANDARD)))


def confidence_status(confidence: Column) -> Column:
    return F.when(confidence < LOW_CONFIDENCE_BELOW, F.lit(LOW_CONFIDENCE_STATUS)).otherwise(F.lit(OK_STATUS))


def confidence_percent(confidence: Column) -> Column:
    """Confidence as a percent with one decimal."""
    return F.round(confidence * 100, 1)


def confidence_band(confidence: Column) -> Column:
    return (F.when(confidence >= HIGH_TRUST_FROM, F.lit(HIGH_TRUST))
            .when(confidence >= MEDIUM_FROM, F.lit(MEDIUM))
            .otherwise(F.lit(LOW_DATA)))


def whole_percent_text(confidence: Column) -> Column:
    """Confidence as a whole percent with a percent sign, e.g. ``84%``."""
    return F.concat(F.round(confidence * 100, 0).cast("long").cast("string"), F.lit("%"))


def money_text(amount: Column) -> Column:
    """Money as ``KES 1,234.50``: thousands commas and two decimals."""
    return F.concat(F.lit(CURRENCY + " "), F.format_number(amount.cast("double"), 2))


def signed_percent_text(value: Column) -> Column:
    """A percent with a sign and one decimal, e.g. ``+3.2%``; zero prints ``+0.0%``."""
    rounded = F.round(value, 1)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.format_string("%.1f", F.abs(rounded)), F.lit("%"))


def percent_one_decimal_text(value: Column) -> Column:
    """A plain number with one decimal, as in ``Applied 6.0% reduction``."""
    rounded = F.round(value, 1)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.format_string("%.1f", F.abs(rounded)))
