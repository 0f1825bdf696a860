"""Declared schemas of the store and the fixed vocabularies of the lookup job.

Every read of a stored table passes one of these schemas, so a table is never
inferred from its files and an absent table reads as an empty DataFrame of the
right shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Outcome of one lookup, as the lookup job writes it.
STATUSES = ("ok", "noanswer", "nxdomain", "timeout", "error")

# Statuses that are not errors: the name answered, with or without the type.
NON_ERROR_STATUSES = ("ok", "noanswer")

# Statuses that settle what a (domain, type) holds; timeouts and errors do not.
CONCLUSIVE_STATUSES = ("ok", "noanswer", "nxdomain")

# Record types the lookup job asks for when none are given, in this order.
DEFAULT_RECORD_TYPES = ("A", "AAAA", "MX", "TXT", "NS", "CNAME")

ANSWER = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("ttl", T.IntegerType()),
    ]
)
ANSWERS = T.ArrayType(ANSWER)

RUNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

DOMAINS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DNS_RECORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("domain_id", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

RESOLUTION_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("domain_id", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolved_at", T.TimestampType()),
    ]
)

# Lookups of one run, staged before any fact table is written.
ATTEMPTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("domain_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("type_pos", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", ANSWERS),
        T.StructField("resolved_at", T.TimestampType()),
    ]
)

# Raw domain list as users submit it.
TARGETS = T.StructType([T.StructField("domain", T.StringType())])

# The normalised names a run set out to look up, saved when it opens.
RUN_TARGETS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("name", T.StringType())])

# A scripted resolver: the answer given to the k-th call for (name, type).
LOOKUP_RESPONSES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", ANSWERS),
    ]
)

# Result of the bulk lookup for one planned (name, type).
STAGED = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("type_pos", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", ANSWERS),
        T.StructField("calls", T.IntegerType()),
        T.StructField("resolved_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "runs": RUNS,
    "domains": DOMAINS,
    "dns_records": DNS_RECORDS,
    "resolution_log": RESOLUTION_LOG,
    "attempts": ATTEMPTS,
    "targets": TARGETS,
    "run_targets": RUN_TARGETS,
    "lookup_responses": LOOKUP_RESPONSES,
}

# Fact tables: append-only history, one partition per run in a store.
FACT_TABLES = ("dns_records", "resolution_log")
