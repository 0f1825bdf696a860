"""Fill-in-the-middle training texts: cut a text in three and write the middle last.

Texts are cut between units: a run of letters A to Z, or any other single character. Per row, a pattern with two counted
groups takes exactly as many units as prefix and middle have, so one match finds all three parts. The groups are
possessive: they never give units back, which keeps the match linear and its stack flat however long the text is.

Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
#: What stands before prefix, suffix and middle in the output.
MARKS = ("<P>", "<S>", "<M>")
_ORDERS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}
_BACK = {"psm": ("(?s)^<P>(.*?)<S>(.*?)<M>(.*)$", "$1$3$2"), "spm": ("(?s)^<S>(.*?)<P>(.*?)<M>(.*)$", "$2$3$1")}


def restore(output: Column, form: Column) -> Column:
    """The original text, from an output and its form."""
    text = output
    for name, (pattern, order) in _BACK.items():
        text = F.when(form == name, F.regexp_replace(output, pattern, order)).otherwise(text)
    return text


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) as rows of doc_id, n, form, prefix_chars, middle_chars and output.

    n is the number of units. Both cuts, the form and the order are drawn from a hash of ``seed`` and the id, so they are
    the same in every run. Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), or ``plain``, the
    text as it is: ``plain_percent`` of all texts, the empty ones and those that hold one of ``MARKS`` already. A null
    text counts as empty, a null id as an empty one. Repeated rows are each returned; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    cuts = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("bigint").alias("n"), *drawn)
    formed = cuts.select(
        "doc_id", "text", "n", F.least(F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)).alias("a"),
        F.greatest(F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)).alias("b"),
        F.when((F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
        .when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string("(?s)^((?:[A-Za-z]++|[^A-Za-z]){%d}+)((?:[A-Za-z]++|[^A-Za-z]){%d}+)(.*+)$",
                              F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", _ORDERS["spm"]).otherwise(_ORDERS["psm"])
    written = formed.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, order)).alias("output"))
    # No mark occurs in the text, so the first of each kind is the one written here.
    prefix, suffix, middle = (F.locate(mark, F.col("output")) for mark in MARKS)
    cut = F.col("form") != "plain"
    return written.select(
        "doc_id", "n", "form",
        F.when(cut, F.when(F.col("form") == "psm", suffix).otherwise(middle) - prefix - 3).cast("bigint").alias("prefix_chars"),
        F.when(cut, F.length("output") - middle - 2).cast("bigint").alias("middle_chars"), "output")


def fill_report(docs: DataFrame, **options) -> DataFrame:
    """What ``fill_in_middle`` makes of each row, with digests of the output and of the text restored from it."""
    return fill_in_middle(docs, **options).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
