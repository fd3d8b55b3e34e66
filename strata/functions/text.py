"""Text column functions used by cleaning, staging and validation.

All are built-in Spark expressions, so they stay inside generated code.
Regular expressions use ``(?U)`` so that white space means Unicode white
space, not only ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email and phone patterns of the staging and validation rules.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE_PATTERN = r"^\+?[\d\s\-\(\)]{10,}$"

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL text gives False.

    Java's ``$`` also matches before a final line break, so the pattern's end
    anchor is replaced by ``\\z`` to demand a match up to the last character.
    """
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return F.coalesce(_col(c).rlike(f"^(?:{body})\\z"), F.lit(False))


def is_valid_email(c) -> Column:
    return full_match(c, EMAIL_PATTERN)


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def collapse_space(c) -> Column:
    """Strip the ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


def standardize(c) -> Column:
    """Lower-case, trimmed, inner white space collapsed."""
    return F.lower(collapse_space(c))


def capitalize_words(c) -> Column:
    """Split on white space, upper-case each word's first character, lower-case the rest."""
    return F.initcap(collapse_space(c))


def email_username(c) -> Column:
    return F.substring_index(_col(c), "@", 1)


def email_domain(c) -> Column:
    return F.substring_index(_col(c), "@", -1)


def mask_email(c) -> Column:
    """First character of the user name, then ``***@`` and the domain."""
    return F.concat(F.substring(email_username(c), 1, 1), F.lit("***@"), email_domain(c))
