"""Column expressions for domain names.

Normalisation is trim, lower-case, strip trailing dots, in that order and with
no second trim, so ``"a.com ."`` keeps its space as ``"a.com "``. Spark's
``trim`` removes only spaces; the pattern below removes every Unicode
white-space character and the separators U+001C to U+001F, as Python's
``str.strip()`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WHITESPACE = r"^[\p{IsWhite_Space}\x{1c}-\x{1f}]+|[\p{IsWhite_Space}\x{1c}-\x{1f}]+$"
_TRAILING_DOTS = r"\.+$"

# Longest host name and label, in characters (RFC 1035 limits).
MAX_NAME_LENGTH = 253
MAX_LABEL_LENGTH = 63


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def normalize_name(c) -> Column:
    """Trim, lower-case, then remove every trailing dot. NULL stays NULL."""
    return F.regexp_replace(F.lower(strip_whitespace(c)), _TRAILING_DOTS, "")


def host_name_problem(raw) -> Column:
    """Why a raw target line is not a usable host name, or NULL if it is.

    Reasons, first that applies: ``null``, ``empty``, ``bad_character`` (not
    an ASCII letter, digit, hyphen, underscore or dot), ``bad_label`` (an
    empty label or one over 63 characters) and ``too_long`` (over 253).
    """
    raw = _col(raw)
    name = normalize_name(raw)
    label_lengths = F.transform(F.split(name, r"\.", -1), lambda label: F.length(label))
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(name == "", F.lit("empty"))
        .when(name.rlike(r"[^A-Za-z0-9_.\-]"), F.lit("bad_character"))
        .when(
            F.exists(
                label_lengths, lambda n: (n == 0) | (n > MAX_LABEL_LENGTH)
            ),
            F.lit("bad_label"),
        )
        .when(F.length(name) > MAX_NAME_LENGTH, F.lit("too_long"))
    )
