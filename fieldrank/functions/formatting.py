"""Display expressions: the priority score, reason chips and card labels.

Numbers inside labels are printed with ``format_number``, which rounds the
exact binary value of a double with ties to even, the way Python's format
strings do; commas it adds are removed where the label has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the reason rules.
OVERDUE_DAYS = 30
HIGH_PEST_REPORTS = 2
PEST_REPORTS = 1
HEAVY_RAIN_MM = 25
HIGH_VALUE_SALES = 200_000
CROP_STRESS_NDVI = 0.3
KHARIF_MONTHS = (6, 10)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def priority_score(probability: str | Column) -> Column:
    """Probability on a 0-100 scale rounded to one decimal, ties to even.

    Multiplies by ten and rounds to the nearest integer the way NumPy's
    ``round(x, 1)`` does, so scores agree with that convention.
    """
    return F.rint(_col(probability) * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)


def plain_number(value: Column, digits: int) -> Column:
    """A number with ``digits`` decimals, ties to even, without thousands separators."""
    return F.regexp_replace(F.format_number(value, digits), ",", "")


def chip(code: str, severity: str, label: Column) -> Column:
    return F.struct(F.lit(code).alias("code"), F.lit(severity).alias("severity"),
                    label.alias("label"))


def reason_chips(days_since_visit: str | Column = "days_since_visit",
                 pest_pressure: str | Column = "pest_pressure_14d",
                 rain_7d: str | Column = "recent_rain_7d_mm",
                 tier: str | Column = "tier",
                 sales: str | Column = "avg_monthly_sales_inr",
                 ndvi: str | Column | None = "ndvi",
                 month: str | Column | None = "month") -> Column:
    """Ordered reasons for recommending a visit, as array<struct<code, severity, label>>.

    Every rule that holds contributes one chip, in a fixed order; a null input
    never meets a condition. When no rule holds the list is a single
    ``routine`` chip. ``ndvi`` and ``month`` may be None when a caller has no
    such column, which switches those rules off.
    """
    dsv, pp, rain, t, s = (_col(days_since_visit), _col(pest_pressure), _col(rain_7d),
                           _col(tier), _col(sales))
    rules = [
        F.when(dsv >= OVERDUE_DAYS,
               chip("overdue", "warn", F.concat(dsv.cast("string"), F.lit("d since visit")))),
        F.when(pp >= HIGH_PEST_REPORTS, chip("pest_high", "danger", F.lit("high pest activity")))
         .when(pp >= PEST_REPORTS, chip("pest", "warn", F.lit("pest activity"))),
        F.when(rain >= HEAVY_RAIN_MM,
               chip("rain", "info", F.concat(plain_number(rain, 0), F.lit("mm rain (7d)")))),
        F.when(t == "A", chip("tier_a", "info", F.lit("Tier A account"))),
        F.when(s >= HIGH_VALUE_SALES,
               chip("high_value", "info",
                    F.concat(F.lit("₹"), plain_number(s / F.lit(1000.0), 0), F.lit("k/mo")))),
    ]
    if ndvi is not None:
        n = _col(ndvi)
        rules.append(F.when(n < CROP_STRESS_NDVI,
                            chip("crop_stress", "danger",
                                 F.concat(F.lit("crop stress (NDVI "), plain_number(n, 2), F.lit(")")))))
    if month is not None:
        m = _col(month)
        rules.append(F.when(m.between(*KHARIF_MONTHS), chip("season", "info", F.lit("peak kharif season"))))
    matched = F.array_compact(F.array(*rules))
    routine = F.array(chip("routine", "info", F.lit("Routine check-in")))
    return F.when(F.size(matched) > 0, matched).otherwise(routine)


def title_words(c: str | Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower case."""
    return F.initcap(_col(c))


def rupees(amount: str | Column) -> Column:
    """'₹' and the amount with comma thousands separators."""
    return F.concat(F.lit("₹"), F.format_number(_col(amount), 0))


def long_date(d: Column) -> Column:
    """A date as e.g. 'Friday, 22 May 2026'."""
    return F.date_format(d, "EEEE, dd MMM yyyy")
