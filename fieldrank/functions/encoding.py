"""Column expressions that encode account attributes and readings.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier letters and the score the model sees for each; other values score null.
TIER_SCORES = {"A": 3, "B": 2, "C": 1}

# Crops with their own one-hot model feature, in feature order.
FLAGGED_CROPS = ("chilli", "maize", "cotton")

# Monthly sales above which an account falls in tier A, and above which in tier B.
TIER_A_SALES = 200_000
TIER_B_SALES = 100_000

# Plausible reading ranges; values outside are clamped to the nearest bound.
HUMIDITY_RANGE = (30.0, 95.0)
TEMPERATURE_RANGE = (22.0, 44.0)
NDVI_RANGE = (0.1, 0.9)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier_score(tier: str | Column = "tier") -> Column:
    """A -> 3, B -> 2, C -> 1, anything else (including lower case) -> null."""
    t = _col(tier)
    expr = None
    for letter, score in TIER_SCORES.items():
        expr = (F.when(t == letter, F.lit(score)) if expr is None
                else expr.when(t == letter, F.lit(score)))
    return expr.cast("int")


def crop_flag(crop: str, primary_crop: str | Column = "primary_crop") -> Column:
    """1 when the crop is spelled exactly ``crop``, else 0 (null gives 0)."""
    return _col(primary_crop).eqNullSafe(F.lit(crop)).cast("int")


def crop_flags(primary_crop: str | Column = "primary_crop") -> list[Column]:
    return [crop_flag(c, primary_crop).alias(f"crop_{c}") for c in FLAGGED_CROPS]


def tier_band(sales: str | Column = "avg_monthly_sales_inr") -> Column:
    """Tier implied by monthly sales: A above 200,000, B above 100,000, else C."""
    s = _col(sales)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > TIER_A_SALES, F.lit("A"))
            .when(s > TIER_B_SALES, F.lit("B"))
            .otherwise(F.lit("C")))


def clamp(value: str | Column, low: float, high: float) -> Column:
    """Bound a reading to [low, high]; nulls stay null."""
    v = _col(value)
    return F.when(v.isNull(), v).otherwise(F.greatest(F.lit(low), F.least(F.lit(high), v)))


_YEAR_MONTH = r"^(\d{4})-(\d{1,2})$"
_MONTH_SLASH_YEAR = r"^(\d{2})/(\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def month_start(month: str | Column = "month") -> Column:
    """First day of the month written as yyyy-MM, yyyy-M, MM/yyyy or yyyy-MM-dd.

    The day of a full date is ignored. Any other spelling, or a month number
    outside 1-12, gives null; callers quarantine those lines.
    """
    m = _col(month)
    year = (F.when(m.rlike(_YEAR_MONTH), F.regexp_extract(m, _YEAR_MONTH, 1))
            .when(m.rlike(_MONTH_SLASH_YEAR), F.regexp_extract(m, _MONTH_SLASH_YEAR, 2))
            .when(m.rlike(_ISO_DATE), F.regexp_extract(m, _ISO_DATE, 1)))
    mon = (F.when(m.rlike(_YEAR_MONTH), F.regexp_extract(m, _YEAR_MONTH, 2))
           .when(m.rlike(_MONTH_SLASH_YEAR), F.regexp_extract(m, _MONTH_SLASH_YEAR, 1))
           .when(m.rlike(_ISO_DATE), F.regexp_extract(m, _ISO_DATE, 2)))
    y = year.cast("int")
    mo = mon.cast("int")
    return F.when(mo.between(1, 12) & y.isNotNull(), F.make_date(y, mo, F.lit(1)))


def month_key(date: str | Column) -> Column:
    """A date printed as yyyy-MM."""
    return F.date_format(_col(date), "yyyy-MM")
