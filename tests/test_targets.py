"""Target cleaning, validation and the work plan."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import spark_rows
from dnstrail.functions.names import normalize_name
from dnstrail.operators.targets import invalid_targets, normalize_targets, work_plan

CASES = [
    ("Example.COM", "example.com"),
    ("example.com.", "example.com"),
    ("  example.com  ", "example.com"),
    ("\tA.com\n", "a.com"),
    ("a.com...", "a.com"),
    ("a.com .", "a.com "),
    (".a.com", ".a.com"),
    (".", ""),
    ("　x.example ", "x.example"),
    ("\x1cx.example\x1f", "x.example"),
    ("ÄB.Example", "äb.example"),
]


def test_normalisation_cases(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in CASES], "domain string")
    got = [r[0] for r in df.select(normalize_name("domain")).collect()]
    assert got == [want for _, want in CASES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12), max_size=8))
def test_normalisation_agrees_with_python(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "domain string")
    got = [r[0] for r in df.select(normalize_name("domain")).collect()]
    white = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    assert got == [s.strip(white).lower().rstrip(".") for s in lines]


def test_normalize_targets_drops_null_and_repeats(spark):
    df = spark.createDataFrame(
        [("example.com",), ("EXAMPLE.COM",), ("example.com.",), (None,), (".",), ("  ",)], "domain string"
    )
    assert sorted(spark_rows(normalize_targets(df))) == [("",), ("example.com",)]


def test_work_plan_dedupes_types_keeping_first(spark):
    df = spark.createDataFrame([("a.example",), ("B.example",)], "domain string")
    rows = sorted(spark_rows(work_plan(df, ["NS", "A", "ns", "A"])))
    assert rows == sorted(
        [(n, t, i) for n in ("a.example", "b.example") for i, t in enumerate(["NS", "A", "ns"])]
    )


@pytest.mark.parametrize(
    "raw,reason",
    [
        (None, "null"),
        ("..", "empty"),
        ("https://a.example/x", "bad_character"),
        ("a.com .", "bad_character"),
        ("bücher.example", "bad_character"),
        (".a.example", "bad_label"),
        ("a..example", "bad_label"),
        ("x" * 64 + ".example", "bad_label"),
        (".".join(["a" * 60] * 5), "too_long"),
        ("ok-name_1.example", None),
    ],
)
def test_invalid_target_reasons(spark, raw, reason):
    df = spark.createDataFrame([(raw,)], "domain string")
    got = spark_rows(invalid_targets(df))
    assert got == ([] if reason is None else [(raw, reason, 1)])


def test_work_plan_row_count_is_names_times_types(spark, small):
    from dnstrail.sources.store import Store

    tg = Store(spark, small).table("targets")
    names = normalize_targets(tg).count()
    assert work_plan(tg).count() == names * 6
    assert work_plan(tg).filter(F.col("type_pos") == 5).count() == names


def test_read_targets_keeps_lines_as_typed(spark, tmp_path):
    from dnstrail.sources.targets import read_targets

    path = tmp_path / "targets.txt"
    path.write_text("Example.COM.\n  a.example\t\n\n.\n", encoding="utf-8")
    lines = [r.domain for r in read_targets(spark, str(path)).collect()]
    assert lines == ["Example.COM.", "  a.example\t", "", "."]
    assert sorted(spark_rows(normalize_targets(read_targets(spark, str(path))))) == [
        ("",), ("a.example",), ("example.com",)
    ]
