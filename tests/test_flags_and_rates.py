"""Flag interpretation and rate rounding."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions.flags import flag_is_recognised, flag_is_set
from tarmac.functions.rates import percentage, to_warehouse_percentage


def python_is_set(text):
    """Plain-Python statement of the rule, used as the expected value."""
    if text is None:
        return False
    t = text.strip(" ")
    if t.lower() == "true":
        return True
    try:
        return float(t) == 1.0
    except ValueError:
        return False


CASES = [
    ("True", True), ("true", True), ("TRUE", True), (" true", True), ("1", True), ("1.0", True),
    ("1.00", True), (" 1 ", True), ("False", False), ("0", False), ("0.0", False), ("0.00", False),
    ("2", False), ("-1", False), ("1.5", False), ("NA", False), ("yes", False), ("", False), (None, False),
]


def test_flag_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "v string")
    got = [r[0] for r in df.select(flag_is_set("v")).collect()]
    assert got == [e for _, e in CASES]


def test_flag_on_boolean_and_numeric_columns(spark):
    df = spark.createDataFrame([(True, 1.0, 1), (False, 0.0, 2), (None, None, None)], "b boolean, d double, i int")
    rows = df.select(flag_is_set("b"), flag_is_set("d"), flag_is_set("i")).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (False, False, False), (False, False, False)]


def test_recognised_values(spark):
    values = ["True", "false", "0", "1.0", "0.00", "", None, " true", "NA", "2", "-1", "1.5", "yes"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(flag_is_recognised("v")).collect()]
    assert got == [True] * 8 + [False] * 5


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 01.TtRrUuEeFfAaLlSsNn-+", max_size=6)), min_size=1, max_size=30))
def test_flag_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(flag_is_set("v")).collect()]
    assert got == [python_is_set(v) for v in values]


def test_rounding_order_and_half_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 32), (2, 3), (0, 5), (5, 5)], "k long, n long")
    got = [r[0] for r in df.select(percentage("k", "n")).collect()]
    assert got == [14.37, 3.13, 66.67, 0.0, 100.0]


def test_percentage_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "k long, n long")
    assert df.select(percentage("k", "n")).first()[0] is None


def test_warehouse_percentage(spark):
    df = spark.createDataFrame([(14.374,), (999.994,), (999.996,), (-1000.0,), (None,), (3.125,)], "x double")
    got = [r[0] for r in df.select(to_warehouse_percentage("x")).collect()]
    assert [None if g is None else float(g) for g in got] == [14.37, 999.99, None, None, None, 3.13]
    assert not any(isinstance(g, float) and math.isnan(g) for g in got)


def test_java_number_forms_are_unset(spark):
    rows = [("1f",), ("1d",), ("1D",), ("0x1p0",), ("\t1",), ("NaN",)]
    df = spark.createDataFrame(rows, "v string")
    assert [r[0] for r in df.select(flag_is_set("v")).collect()] == [False] * len(rows)
