import datetime

import pytest
from pyspark.sql import functions as F

from tablekit.functions.dates import parse_short_date
from tablekit.functions.text import plain_decimal
from tablekit.plans import ratings


def _dates(spark, texts, century_start=1950):
    # Date texts are made up by each test.
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from tablekit.functions.dates import parse_short_date, unpadded_date_text

    out = df.select(parse_short_date(F.col("t"), century_start).alias("d")).select(
        "d", unpadded_date_text(F.col("d")).alias("s")
    )
    return [(r.d, r.s) for r in out.collect()]


def test_short_dates(spark):
    got = _dates(spark, ["11/8/17", "4/23/96", "9/2/00", "", None, "10/30/1583", "8/2/6", "2/30/10", "13/1/05", "1/1/50", "1/1/49"])
    assert got == [
        (datetime.date(2017, 11, 8), "2017-11-8"),
        (datetime.date(1996, 4, 23), "1996-4-23"),
        (datetime.date(2000, 9, 2), "2000-9-2"),
        (None, None),
        (None, None),
        (datetime.date(1583, 10, 30), "1583-10-30"),
        (datetime.date(6, 8, 2), "6-8-2"),
        (datetime.date(2010, 3, 2), "2010-3-2"),
        (datetime.date(2006, 1, 1), "2006-1-1"),
        (datetime.date(1950, 1, 1), "1950-1-1"),
        (datetime.date(2049, 1, 1), "2049-1-1"),
    ]


def test_century_start_parameter(spark):
    assert _dates(spark, ["1/1/95"], century_start=2000)[0][0] == datetime.date(2095, 1, 1)


def test_bad_date_text_fails(spark):
    # Made-up text in the wrong date shape.
    with pytest.raises(Exception, match="not a M/d/y date"):
        _dates(spark, ["2015-10-06"])


def test_rating_lines(spark):
    # Rating lines made up for the test, several deliberately malformed.
    lines = [
        "1::10::4::100",
        "1::10::4.5::100::",  # trailing empty field is removed
        "2:: 11 ::3::101",  # spaces around a field are allowed
        "",
        "3::12::5",  # too few fields
        "3::12::5::1::9",  # too many fields
        "3::x12::5::1",  # not numeric
        "99999999999::1::1::1",  # user id beyond 32 bits
        "4::13::.5::7",
        "1::10::4::100",  # repeated line stays
    ]
    parsed = ratings.parse_rating_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    good = sorted(tuple(r) for r in ratings.parsed_ratings(parsed).collect())
    assert good == sorted([(1, 10, 4.0, 100), (1, 10, 4.5, 100), (2, 11, 3.0, 101), (4, 13, 0.5, 7), (1, 10, 4.0, 100)])
    bad = sorted(r.value for r in ratings.quarantined_lines(parsed).collect())
    assert bad == sorted(["", "3::12::5", "3::12::5::1::9", "3::x12::5::1", "99999999999::1::1::1"])
    report = ratings.parse_report(parsed).first()
    assert (report.parsed_lines, report.quarantined_lines) == (5, 5)


def test_ingest_writes_ratings_and_quarantine(spark, tmp_path):
    # Rating lines made up for the test, two of them malformed.
    lines = spark.createDataFrame([("1::2::3::4",), ("bad",), ("5::6::2.5::7::",), ("",)], "value string")
    good, bad, report = ratings.ingest_rating_lines(spark, lines, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in good.collect()) == [(1, 2, 3.0, 4), (5, 6, 2.5, 7)]
    assert sorted(r.value for r in bad.collect()) == ["", "bad"]
    assert tuple(report.first()) == (2, 2)


def test_strict_parse_fails_on_a_bad_line(spark):
    # Rating lines made up for the test, the second one malformed.
    lines = spark.createDataFrame([("1::2::3::4",), ("1::x::3::4",)], "value string")
    with pytest.raises(Exception, match="unparseable rating line: 1::x::3::4"):
        ratings.parsed_ratings(ratings.parse_rating_lines(lines, on_bad="fail")).collect()
    good = spark.createDataFrame([("1::2::3::4",)], "value string")
    assert ratings.parsed_ratings(ratings.parse_rating_lines(good, on_bad="fail")).count() == 1


def test_text_that_ends_in_a_line_break_is_no_number_and_no_date(spark):
    row = spark.range(1).select(plain_decimal(F.lit("12.5\n")).alias("n")).first()
    assert row.n is None
    with pytest.raises(Exception, match="not a M/d/y date"):
        spark.range(1).select(parse_short_date(F.lit("7/9/15\n"))).collect()


def test_rating_with_a_line_break_behind_the_separators(spark):
    """A fifth field that holds only a line break is a field, so the line is set aside."""
    lines = spark.createDataFrame([("1::2::3.5::4::\n",), ("1::2::3.5::4::",), ("1::2::3.5\n::4",)], "value string")  # made up
    assert [r.parsed for r in ratings.parse_rating_lines(lines).collect()] == [False, True, True]
