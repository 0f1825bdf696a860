"""From a raw target list to the lookup work plan.

The distinct step on the normalised name hash-partitions the names; the work
plan then multiplies them by the record types with ``explode`` over a literal
array, not a join, so the plan stays partitioned by name for the lookup step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.functions.names import host_name_problem, normalize_name
from dnstrail.schemas import DEFAULT_RECORD_TYPES

# The normalisation of the names module, restated for DuckDB (RE2): Python's
# white-space characters are ASCII \t-\r, U+001C-U+001F, U+0085 and \p{Z}.
NORMALIZE_SQL_EXPR = (
    "regexp_replace(lower(regexp_replace(domain, "
    "'^[\\t-\\r \\x{1c}-\\x{1f}\\x{85}\\p{Z}]+|[\\t-\\r \\x{1c}-\\x{1f}\\x{85}\\p{Z}]+$', '', 'g')), "
    "'\\.+$', '')"
)

NORMALIZE_TARGETS_SQL = f"""
SELECT DISTINCT {NORMALIZE_SQL_EXPR} AS name FROM targets WHERE domain IS NOT NULL
"""


def normalize_targets(targets: DataFrame) -> DataFrame:
    """Distinct normalised names of the raw target list; NULL lines are dropped.

    The empty string (from ``.`` or white space only) is kept, as a name the
    job will register and look up.
    """
    return (
        targets.filter(F.col("domain").isNotNull())
        .select(normalize_name("domain").alias("name"))
        .distinct()
    )


def distinct_types(record_types: Iterable[str]) -> list[str]:
    """Record types with repeats removed, first occurrences kept, case-sensitive."""
    return list(dict.fromkeys(record_types))


def plan_lookups(names: DataFrame, record_types: Iterable[str] = DEFAULT_RECORD_TYPES) -> DataFrame:
    """Every row of ``names`` once per record type, with the type's position.

    Extra columns of ``names`` (such as a domain id) are carried along.
    """
    types = distinct_types(record_types)
    pairs = F.array(
        *[F.struct(F.lit(t).alias("record_type"), F.lit(i).alias("type_pos")) for i, t in enumerate(types)]
    )
    cols = [c for c in names.columns]
    return names.select(*cols, F.inline(pairs))


def _work_plan_sql(types) -> str:
    values = ", ".join(f"('{t}', {i})" for i, t in enumerate(distinct_types(types)))
    return (
        f"SELECT n.name, t.record_type, CAST(t.type_pos AS INTEGER) AS type_pos FROM ("
        f"{NORMALIZE_TARGETS_SQL}) n CROSS JOIN (VALUES {values}) t(record_type, type_pos)"
    )


WORK_PLAN_SQL = _work_plan_sql(DEFAULT_RECORD_TYPES)


def work_plan(targets: DataFrame, record_types: Iterable[str] = DEFAULT_RECORD_TYPES) -> DataFrame:
    """Every distinct normalised target with every distinct requested record type."""
    return plan_lookups(normalize_targets(targets), record_types)


INVALID_TARGETS_SQL = f"""
WITH t AS (SELECT domain AS raw, {NORMALIZE_SQL_EXPR} AS name FROM targets),
r AS (
  SELECT raw,
         CASE WHEN raw IS NULL THEN 'null'
              WHEN name = '' THEN 'empty'
              WHEN regexp_matches(name, '[^A-Za-z0-9_.\\-]') THEN 'bad_character'
              WHEN list_bool_or(list_transform(string_split(name, '.'), lambda x: length(x) = 0 OR length(x) > 63))
                THEN 'bad_label'
              WHEN length(name) > 253 THEN 'too_long' END AS reason
  FROM t)
SELECT raw, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY raw, reason
"""


def classify_targets(targets: DataFrame) -> DataFrame:
    """Each raw line with its normalised name and the reason it is unusable, or NULL."""
    return targets.select(
        F.col("domain").alias("raw"),
        normalize_name("domain").alias("name"),
        host_name_problem("domain").alias("reason"),
    )


def invalid_targets(targets: DataFrame) -> DataFrame:
    """Lines whose normalised form is not a usable host name, with the reason and line count."""
    return (
        classify_targets(targets)
        .filter(F.col("reason").isNotNull())
        .groupBy("raw", "reason")
        .agg(F.count("*").alias("lines"))
    )


DROPPED_DOMAINS_SQL = f"""
SELECT id, name FROM domains d
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT {NORMALIZE_SQL_EXPR} AS n FROM targets WHERE domain IS NOT NULL) t
  WHERE t.n = d.name)
"""


def dropped_domains(domains: DataFrame, targets: DataFrame) -> DataFrame:
    """Registered domains that are no longer on the submitted target list."""
    return (
        domains.select("id", "name")
        .join(normalize_targets(targets), "name", "left_anti")
        .select("id", "name")
    )
