"""White-space collapse and exact powers."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tidewater.functions.text import collapse_whitespace, remove_extra_spaces


def test_runs_of_spaces_become_one(spark):
    df = spark.createDataFrame([(1, "harbour  light"), (2, "old   sea    wall"), (3, "pier")], "n bigint, place string")
    got = [r["place"] for r in remove_extra_spaces(df, "place").orderBy("n").collect()]
    assert got == ["harbour light", "old sea wall", "pier"]


def test_edge_values(spark):
    values = [" a \t\n b ", None, "", "a  b", "x　　y", "\r\n\x0b\x0c"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(collapse_whitespace("s")).collect()]
    assert got == [" a b ", None, "", "a  b", "x　　y", " "]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\r\x0b\x0cab ", max_size=12), min_size=1, max_size=8))
def test_idempotent_and_never_longer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(collapse_whitespace("s").alias("s"))
    twice = once.select(collapse_whitespace("s").alias("s"))
    a = [r[0] for r in once.collect()]
    assert a == [r[0] for r in twice.collect()]
    assert all(len(x) <= len(v) for x, v in zip(a, values))
