"""Text standardization and the e-mail rule used by cleansing and the API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The e-mail rule of the cleansing layer (Java regex; ``$`` also matches just
# before one final line break).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_words(c: Column | str) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest (``o'NEIL mary-jane`` -> ``O'neil Mary-jane``)."""
    return F.initcap(trim_spaces(c))


def lower_trimmed(c: Column | str) -> Column:
    return F.lower(trim_spaces(c))


def digits_only(c: Column | str) -> Column:
    """Keep only 0-9; a value with no digit becomes the empty string, NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def is_valid_email(c: Column | str) -> Column:
    """Non-NULL and matching :data:`EMAIL_PATTERN` as stored; never NULL itself."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & c.rlike(EMAIL_PATTERN), F.lit(False))
