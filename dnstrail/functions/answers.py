"""Column expressions that parse raw answer text.

Answers are stored as the resolver renders them: MX as ``PRIORITY HOST``
(the null MX is ``0 .``), TXT as one or more double-quoted chunks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Policy qualifiers an SPF record may end with.
SPF_ALL_TERMS = ("-all", "~all", "?all", "+all", "all")

# The MX answer by which a domain declares it accepts no mail.
NULL_MX = "0 ."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _after_first_space(v: Column) -> Column:
    return F.substr(v, F.instr(v, " ") + 1)


def mx_priority(value="value") -> Column:
    """Leading decimal integer of an MX answer; NULL without a space or if it overflows an int."""
    v = _col(value)
    return F.when(F.instr(v, " ") > 0, F.regexp_extract(v, r"^([0-9]+)", 1).try_cast("int"))


def mx_host(value="value") -> Column:
    """Text after the first space of an MX answer, unchanged; NULL without a space."""
    v = _col(value)
    return F.when(F.instr(v, " ") > 0, _after_first_space(v))


def txt_content(value="value") -> Column:
    """Contents of every double-quoted chunk, concatenated; NULL if there is none."""
    chunks = F.regexp_extract_all(_col(value), F.lit(r'"([^"]*)"'), 1)
    return F.when(F.size(chunks) > 0, F.array_join(chunks, ""))


def mail_host(value="value") -> Column:
    """Lower-cased MX host without trailing dots; empty for the null MX."""
    return F.regexp_replace(F.lower(_after_first_space(_col(value))), r"\.+\z", "")


def is_spf(content="content") -> Column:
    """TXT content that starts with ``v=spf1`` (any case), then a space or the end."""
    return F.coalesce(_col(content).rlike(r"^(?i)v=spf1( |\z)"), F.lit(False))


def spf_policy_term(content="content") -> Column:
    """The final ``all`` qualifier of an SPF record, NULL if it ends otherwise."""
    last = F.element_at(F.split(_col(content), " "), -1)
    return F.when(last.isin(*SPF_ALL_TERMS), last)
