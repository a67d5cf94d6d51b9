"""Column functions against plain-Python versions of the same rules, on generated text."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoal.functions.text import number_text_to_decimal
from shoal.functions.timeparse import parse_report_time
from shoal.operators.rules import Rule, apply_rules

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\+(\d{2})(?::?(\d{2}))?)?", text)
    try:
        if m and "+" not in text:
            return dt.datetime(*map(int, m.groups()[:6]))
        if m:
            base = dt.datetime(*map(int, m.groups()[:6]))
            return base - dt.timedelta(hours=int(m.group(7)), minutes=int(m.group(8) or 0))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}|\d{4}) (\d{1,2}):(\d{2})", text)
        if m:
            month, day, year, hour, minute = m.groups()
            y = int(year)
            if len(year) == 2:
                y += 1900 if y >= 69 else 2000
            return dt.datetime(y, int(month), int(day), int(hour), int(minute))
    except ValueError:
        return None
    return None


def _two(n):
    return f"{n:02d}"


times = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y}-{_two(mo)}-{_two(d)} {_two(h)}:{_two(mi)}:{_two(s)}",
              st.integers(1990, 2030), st.integers(1, 13), st.integers(1, 31), st.integers(0, 23),
              st.integers(0, 59), st.integers(0, 59)),
    st.builds(lambda y, mo, d, h, oh, om: f"{y}-{_two(mo)}-{_two(d)} {_two(h)}:15:30+{_two(oh)}{om}",
              st.integers(2019, 2022), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
              st.integers(0, 12), st.sampled_from(["", ":00", ":30"])),
    st.builds(lambda mo, d, y, h, mi: f"{mo}/{d}/{y} {h}:{_two(mi)}",
              st.integers(1, 12), st.integers(1, 31), st.sampled_from(["20", "21", "69", "99", "00", "2020", "2021"]),
              st.integers(0, 23), st.integers(0, 59)),
    st.sampled_from(["2020-03-08T17:33:03", "2020-03-08", "", "n/a", None]),
)


@SETTINGS
@given(st.lists(times, min_size=1, max_size=40))
def test_time_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_report_time(F.col("s"))).collect()]
    assert got == [python_time(t) for t in texts]


def python_number(text):
    if text is None:
        return None
    digits = re.sub(r"[^0-9.]", "", text)
    if digits == "":
        return None
    try:
        value = Decimal(digits)
    except InvalidOperation:
        return None
    if not value.is_finite() or len(digits.split(".")[0].lstrip("0")) > 29:
        return None
    return value.quantize(Decimal("0.000000001"))


numbers = st.one_of(st.text(alphabet="0123456789.,±%-() X*", max_size=12), st.none())


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=40))
def test_number_cleaning_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(number_text_to_decimal(F.col("s"))).collect()]
    want = [python_number(t) for t in texts]
    assert got == want


labels = st.sampled_from(["a", "b", "c", "d"])
rule = st.one_of(
    st.builds(lambda t, v, ls: Rule(target=t, value=v, labels=tuple(ls)), st.sampled_from(["category", "sub"]),
              st.sampled_from(["x", "y", "z"]), st.lists(labels, min_size=1, max_size=2)),
    st.builds(lambda t, v, c, e: Rule(target=t, value=v, column=c, equals=e), st.sampled_from(["category", "sub"]),
              st.sampled_from(["x", "y", "z"]), st.sampled_from(["category", "sub"]), st.sampled_from(["x", "y"])),
    st.builds(lambda ls: Rule(labels=tuple(ls), delete=True), st.lists(labels, min_size=1, max_size=1)),
)


def python_rules(rows, rules):
    rows = [dict(r) for r in rows]
    for r in rules:
        def hit(row):
            if r.labels and row["label"] not in r.labels:
                return False
            if r.column is not None and row[r.column] != r.equals:
                return False
            return True
        if r.delete:
            rows = [row for row in rows if not hit(row)]
        else:
            for row in rows:
                if hit(row):
                    row[r.target] = r.value
    return sorted(tuple(row.values()) for row in rows)


@SETTINGS
@given(st.lists(rule, min_size=1, max_size=8))
def test_staged_rules_match_rules_applied_one_by_one(spark, rules):
    rows = [{"label": lab, "category": None, "sub": None} for lab in ["a", "b", "c", "d", "a"]]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "label string, category string, sub string")
    got = sorted(tuple(r) for r in apply_rules(df, rules).collect())
    assert got == python_rules(rows, rules)
