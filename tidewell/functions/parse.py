"""Parsing of numbers and dates stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.text import ColumnOrName, _col

# Date layouts found in the catalogue and layoffs exports, tried in this order.
LONG_ENGLISH_DATE = "MMMM d, yyyy"
US_SHORT_DATE = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"
CATALOGUE_DATE_FORMATS = (LONG_ENGLISH_DATE, US_SHORT_DATE, ISO_DATE)
LAYOFF_DATE_FORMATS = (US_SHORT_DATE, ISO_DATE)


def parse_date(c: ColumnOrName, formats: tuple[str, ...] = CATALOGUE_DATE_FORMATS,
               strict: bool = False) -> Column:
    """Read trimmed text as a date, trying each layout in turn.

    NULL and blank text give NULL. Text that matches no layout (including impossible dates such as
    2/30/2023) gives NULL in lenient mode and raises in strict mode.
    """
    text = F.trim(_col(c))
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
    if not strict:
        return parsed
    bad = text.isNotNull() & (text != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date: "), text))).otherwise(parsed)
