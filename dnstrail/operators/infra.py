"""Infrastructure views: shared hosts, providers, mail and policy records.

Shared values are where the skew is: a parking address or a large DNS host
can sit in a tenth of all rows. Every grouping by value therefore counts
distinct domains in two hash-aggregation steps, (value, domain) first and
value second, each with a map-side partial step, so no task receives all rows
of a hot value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.functions.answers import NULL_MX, is_spf, mail_host, spf_policy_term, txt_content
from dnstrail.functions.answers import mx_host, mx_priority
from dnstrail.functions.status import is_error
from dnstrail.operators.history import current_records


def _per_value(rows: DataFrame, keys, extra=()):
    """Distinct domains and row counts per value key, in two partial-aggregated steps."""
    per_domain = rows.groupBy(*keys, "domain_id").agg(
        F.count("*").alias("_n"),
        F.min("run_id").alias("_first"),
        F.max("run_id").alias("_last"),
        *extra,
    )
    return per_domain.groupBy(*keys).agg(
        F.count("*").alias("domain_count"),
        F.sum("_n").alias("records"),
        F.min("_first").alias("first_run"),
        F.max("_last").alias("last_run"),
    )


SHARED_ADDRESSES_SQL = """
SELECT record_type, value AS address, count(DISTINCT domain_id) AS domain_count,
       min(run_id) AS first_run, max(run_id) AS last_run
FROM dns_records WHERE record_type IN ('A', 'AAAA')
GROUP BY record_type, value HAVING count(DISTINCT domain_id) >= 2
"""


def shared_addresses(records: DataFrame) -> DataFrame:
    """A and AAAA addresses used by at least two domains: hosting, parking and CDN clusters."""
    rows = records.filter(F.col("record_type").isin("A", "AAAA"))
    return (
        _per_value(rows, ["record_type", "value"])
        .filter(F.col("domain_count") >= 2)
        .select("record_type", F.col("value").alias("address"), "domain_count", "first_run", "last_run")
    )


TOP_NAMESERVERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY domain_count DESC, nameserver) AS INTEGER) AS rank,
       nameserver, domain_count
FROM (SELECT value AS nameserver, count(DISTINCT domain_id) AS domain_count
      FROM dns_records WHERE record_type = 'NS' GROUP BY value)
ORDER BY rank LIMIT 10
"""


def top_nameservers(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` NS values serving the most distinct domains, ranked from 1.

    The limit is the feature: a top-k taken from the fully aggregated counts,
    so only ``n`` rows meet in the final ranking step.
    """
    counts = _per_value(records.filter(F.col("record_type") == "NS"), ["value"])
    top = counts.orderBy(F.desc("domain_count"), "value").limit(n)
    w = Window.orderBy(F.desc("domain_count"), "value")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("value").alias("nameserver"),
        "domain_count",
    )


MX_PROVIDERS_SQL = """
SELECT mail_host, count(DISTINCT domain_id) AS domain_count, count(*) AS records FROM (
  SELECT domain_id, regexp_replace(lower(substr(value, strpos(value, ' ') + 1)), '\\.+$', '') AS mail_host
  FROM dns_records WHERE record_type = 'MX' AND strpos(value, ' ') > 0)
WHERE mail_host <> ''
GROUP BY mail_host
"""


def mx_providers(records: DataFrame) -> DataFrame:
    """Mail hosts by how many domains route mail to them; the null MX is left out."""
    rows = records.filter((F.col("record_type") == "MX") & (F.instr("value", " ") > 0)).select(
        "domain_id", "run_id", mail_host("value").alias("mail_host")
    )
    return (
        _per_value(rows.filter(F.col("mail_host") != ""), ["mail_host"])
        .select("mail_host", "domain_count", "records")
    )


CNAME_TARGETS_SQL = """
SELECT value AS target, count(DISTINCT domain_id) AS domain_count, count(*) AS records,
       max(run_id) AS last_run
FROM dns_records WHERE record_type = 'CNAME' GROUP BY value
"""


def cname_targets(records: DataFrame) -> DataFrame:
    """Alias targets and how many domains point at each: CDN and hosting dependence."""
    rows = records.filter(F.col("record_type") == "CNAME")
    return _per_value(rows, ["value"]).select(
        F.col("value").alias("target"), "domain_count", "records", "last_run"
    )


FAST_FLUX_CANDIDATES_SQL = """
SELECT domain_id, count(DISTINCT value) AS addresses, count(DISTINCT run_id) AS runs,
       max(ttl) AS max_seen_ttl
FROM dns_records WHERE record_type = 'A'
GROUP BY domain_id
HAVING count(DISTINCT value) >= 10 AND max(ttl) IS NOT NULL AND max(ttl) <= 300
"""


def fast_flux_candidates(records: DataFrame, min_addresses: int = 10, max_ttl: int = 300) -> DataFrame:
    """Domains whose A answers rotate through many addresses, all with short TTLs."""
    a = records.filter(F.col("record_type") == "A")
    per_value = a.groupBy("domain_id", "value").agg(F.max("ttl").alias("_ttl"))
    addresses = per_value.groupBy("domain_id").agg(
        F.count("*").alias("addresses"), F.max("_ttl").alias("max_seen_ttl")
    )
    runs = a.select("domain_id", "run_id").distinct().groupBy("domain_id").agg(F.count("*").alias("runs"))
    return (
        addresses.filter(
            (F.col("addresses") >= min_addresses)
            & F.col("max_seen_ttl").isNotNull()
            & (F.col("max_seen_ttl") <= max_ttl)
        )
        .join(runs, "domain_id")
        .select("domain_id", "addresses", "runs", "max_seen_ttl")
    )


ERRORS_BY_NAMESERVER_SQL = """
WITH s AS (SELECT DISTINCT run_id, domain_id, value FROM dns_records WHERE record_type = 'NS'),
l AS (
  SELECT run_id, domain_id, count(*) AS n, count(*) FILTER (WHERE status = 'timeout') AS t,
         count(*) FILTER (WHERE status NOT IN ('ok', 'noanswer') OR status IS NULL) AS e
  FROM resolution_log GROUP BY run_id, domain_id)
SELECT s.value AS nameserver, sum(l.n)::BIGINT AS lookups, sum(l.t)::BIGINT AS timeouts,
       sum(l.e)::BIGINT AS errors, sum(l.e) / sum(l.n) AS error_rate
FROM s JOIN l USING (run_id, domain_id)
GROUP BY s.value
"""


def errors_by_nameserver(log: DataFrame, records: DataFrame) -> DataFrame:
    """Failure rates of lookups grouped by the nameservers serving the domain in that run.

    A (run, domain) is served by every NS value it answered in that run. The
    log is reduced to one row per (run, domain) before the join, so the join
    is between two tables of at most one row per lookup target.
    """
    served = records.filter(F.col("record_type") == "NS").select("run_id", "domain_id", "value").distinct()
    per_target = log.groupBy("run_id", "domain_id").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("status") == "timeout").alias("_t"),
        F.count_if(is_error("status")).alias("_e"),
    )
    return (
        served.join(per_target, ["run_id", "domain_id"])
        .groupBy(F.col("value").alias("nameserver"))
        .agg(F.sum("_n").alias("lookups"), F.sum("_t").alias("timeouts"), F.sum("_e").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("lookups"))
    )


INFRASTRUCTURE_GROUPS_SQL = """
WITH latest AS (
  SELECT domain_id, record_type, max(run_id) AS run_id FROM resolution_log
  WHERE status IN ('ok', 'noanswer', 'nxdomain') GROUP BY domain_id, record_type),
cur AS (
  SELECT DISTINCT r.domain_id, r.record_type, r.value
  FROM dns_records r JOIN latest l USING (domain_id, record_type, run_id)
  WHERE r.record_type IN ('NS', 'A')),
d AS (
  SELECT domain_id,
         coalesce(list_sort(list(value) FILTER (WHERE record_type = 'NS')), []::VARCHAR[]) AS ns_set,
         coalesce(list_sort(list(value) FILTER (WHERE record_type = 'A')), []::VARCHAR[]) AS a_set
  FROM cur GROUP BY domain_id)
SELECT ns_set, a_set, count(*) AS domain_count, min(domain_id) AS first_domain_id
FROM d GROUP BY ns_set, a_set HAVING count(*) >= 2
"""


def infrastructure_groups(log: DataFrame, records: DataFrame) -> DataFrame:
    """Groups of at least two domains with identical current NS and A sets.

    Parked portfolios form one big group; grouping by the two arrays uses
    partial aggregation, so a group's size does not load one task.
    """
    cur = current_records(log, records.filter(F.col("record_type").isin("NS", "A")))
    empty = F.array().cast("array<string>")
    per_domain = cur.groupBy("domain_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("record_type") == "NS", F.col("value")))).alias("ns_set"),
        F.array_sort(F.collect_list(F.when(F.col("record_type") == "A", F.col("value")))).alias("a_set"),
    )
    per_domain = per_domain.select(
        "domain_id", F.coalesce("ns_set", empty).alias("ns_set"), F.coalesce("a_set", empty).alias("a_set")
    ).filter((F.size("ns_set") > 0) | (F.size("a_set") > 0))
    return (
        per_domain.groupBy("ns_set", "a_set")
        .agg(F.count("*").alias("domain_count"), F.min("domain_id").alias("first_domain_id"))
        .filter(F.col("domain_count") >= 2)
    )


NULL_MX_DOMAINS_SQL = """
WITH latest AS (
  SELECT domain_id, record_type, max(run_id) AS run_id FROM resolution_log
  WHERE status IN ('ok', 'noanswer', 'nxdomain') AND record_type = 'MX' GROUP BY domain_id, record_type),
cur AS (
  SELECT DISTINCT r.domain_id, r.value, r.run_id
  FROM dns_records r JOIN latest l USING (domain_id, record_type, run_id))
SELECT domain_id, min(run_id) AS run_id FROM cur
GROUP BY domain_id HAVING count(*) = 1 AND min(value) = '0 .'
"""


def null_mx_domains(log: DataFrame, records: DataFrame) -> DataFrame:
    """Domains whose only current MX answer is the null MX: they accept no mail."""
    cur = current_records(
        log.filter(F.col("record_type") == "MX"), records.filter(F.col("record_type") == "MX")
    )
    return (
        cur.groupBy("domain_id")
        .agg(F.count("*").alias("_n"), F.min("value").alias("_v"), F.min("run_id").alias("run_id"))
        .filter((F.col("_n") == 1) & (F.col("_v") == NULL_MX))
        .select("domain_id", "run_id")
    )


SPF_POLICY_SQL = """
WITH latest AS (
  SELECT domain_id, record_type, max(run_id) AS run_id FROM resolution_log
  WHERE status IN ('ok', 'noanswer', 'nxdomain') AND record_type = 'TXT' GROUP BY domain_id, record_type),
cur AS (
  SELECT DISTINCT r.domain_id, r.value
  FROM dns_records r JOIN latest l USING (domain_id, record_type, run_id)),
c AS (
  SELECT domain_id, value,
         CASE WHEN len(regexp_extract_all(value, '"([^"]*)"', 1)) > 0
              THEN array_to_string(regexp_extract_all(value, '"([^"]*)"', 1), '') END AS content
  FROM cur),
s AS (SELECT * FROM c WHERE regexp_matches(content, '^(?i)v=spf1( |$)'))
SELECT domain_id, count(*) AS spf_count,
       CASE WHEN string_split(min(content), ' ')[-1] IN ('-all', '~all', '?all', '+all', 'all')
            THEN string_split(min(content), ' ')[-1] END AS policy
FROM s GROUP BY domain_id
"""


def spf_policy(log: DataFrame, records: DataFrame) -> DataFrame:
    """Current SPF policy per domain from its current TXT answers.

    ``spf_count`` above one is a misconfiguration. The policy is the final
    ``all`` qualifier of the smallest SPF content, or NULL.
    """
    cur = current_records(
        log.filter(F.col("record_type") == "TXT"), records.filter(F.col("record_type") == "TXT")
    )
    spf = cur.select("domain_id", txt_content("value").alias("content")).filter(is_spf("content"))
    return (
        spf.groupBy("domain_id")
        .agg(F.count("*").alias("spf_count"), F.min("content").alias("_smallest"))
        .select("domain_id", "spf_count", spf_policy_term("_smallest").alias("policy"))
    )


PARSE_RECORDS_SQL = """
SELECT id, record_type, value,
       CASE WHEN record_type = 'MX' AND strpos(value, ' ') > 0
            THEN TRY_CAST(regexp_extract(value, '^([0-9]+)', 1) AS INTEGER) END AS mx_priority,
       CASE WHEN record_type = 'MX' AND strpos(value, ' ') > 0
            THEN substr(value, strpos(value, ' ') + 1) END AS mx_host,
       CASE WHEN record_type = 'TXT' AND len(regexp_extract_all(value, '"([^"]*)"', 1)) > 0
            THEN array_to_string(regexp_extract_all(value, '"([^"]*)"', 1), '') END AS txt_content
FROM dns_records
"""


def parse_records(records: DataFrame) -> DataFrame:
    """Silver layer: MX priority and host and joined TXT content beside the raw text.

    Pure column expressions, so the whole parse runs inside one codegen stage
    of the scan with no shuffle.
    """
    is_mx = F.col("record_type") == "MX"
    is_txt = F.col("record_type") == "TXT"
    return records.select(
        "id",
        "record_type",
        "value",
        F.when(is_mx, mx_priority("value")).alias("mx_priority"),
        F.when(is_mx, mx_host("value")).alias("mx_host"),
        F.when(is_txt, txt_content("value")).alias("txt_content"),
    )
