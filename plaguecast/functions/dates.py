"""Date expressions: season assignment, guarded ISO parsing and crop-age anchors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaguecast import recipe

# The whole text must be four digits, dash, two digits, dash, two digits; ``\z`` rejects a
# trailing newline, which ``$`` would accept.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def season_rule(date_col: Column) -> Column:
    """Month rule of a sample date: core rainy months, late or early review, or missing."""
    m = F.month(date_col)
    lo, hi = recipe.CORE_RAINY_MONTHS
    late_lo, late_hi = recipe.LATE_REVIEW_MONTHS
    return (F.when(date_col.isNull(), F.lit(recipe.RULE_MISSING))
            .when(m.between(lo, hi), F.lit(recipe.RULE_CORE))
            .when(m.between(late_lo, late_hi), F.lit(recipe.RULE_LATE))
            .otherwise(F.lit(recipe.RULE_EARLY)))


def parse_iso_date(text: Column, min_date: str | None = recipe.PRODUCTION_MIN_DATE) -> Column:
    """Date of text that is exactly an ISO calendar date (on or after ``min_date``), else NULL.

    Impossible dates such as ``2020-13-45`` match the shape but give NULL, not an error.
    """
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    shaped = F.when(text.rlike(ISO_DATE_PATTERN), parsed)
    if min_date is None:
        return shaped
    return F.when(shaped >= F.lit(min_date).cast("date"), shaped)


def crop_age_days(start: Column, year: Column, month: int) -> Column:
    """Days from the crop start to the first of ``month`` in ``year``."""
    return F.datediff(F.make_date(year, F.lit(month), F.lit(1)), start)
