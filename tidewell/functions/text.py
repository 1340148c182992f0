"""Text expressions.

Comparisons in the catalogue and layoffs data follow the convention of the database the data was
prepared in: text is equal when it matches ignoring letter case and trailing spaces, while leading
spaces still count. ``fold`` builds that comparison key; grouped output is labelled with the
smallest original spelling (code-point order) so results stay readable and deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Comparison key: lower case, trailing spaces removed; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def folded_equals(c: ColumnOrName, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces. NULL gives NULL (treated as no match)."""
    return fold(c) == F.lit(value.rstrip(" ").lower())


def folded_isin(c: ColumnOrName, values: list[str] | tuple[str, ...]) -> Column:
    """Whole-token membership ignoring case and trailing spaces."""
    return fold(c).isin([v.rstrip(" ").lower() for v in values])


def starts_with_folded(c: ColumnOrName, prefix: str) -> Column:
    """``c LIKE 'prefix%'`` ignoring case."""
    return F.lower(_col(c)).startswith(prefix.lower())


def is_blank(c: ColumnOrName) -> Column:
    """Text that is empty or only spaces (NULL is not blank)."""
    return F.rtrim(_col(c)) == F.lit("")


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip the space character from both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def trim_trailing(c: ColumnOrName, chars: str) -> Column:
    """Strip a trailing run of the given characters."""
    return F.rtrim(_col(c), F.lit(chars))


def replace_text(c: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(_col(c), F.lit(old), F.lit(new))
