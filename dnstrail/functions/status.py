"""Predicates on lookup statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnstrail.schemas import CONCLUSIVE_STATUSES, NON_ERROR_STATUSES


def is_error(status="status") -> Column:
    """True for every status but ``ok`` and ``noanswer``, so ``nxdomain`` counts.

    A NULL status is an error too: it is neither of the two good outcomes.
    """
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(~c.isin(*NON_ERROR_STATUSES), F.lit(True))


def is_good(status="status") -> Column:
    """The name answered, with or without the asked type."""
    return ~is_error(status)


def is_conclusive(status="status") -> Column:
    """The outcome settles what the (domain, type) holds; timeouts do not."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c.isin(*CONCLUSIVE_STATUSES), F.lit(False))
