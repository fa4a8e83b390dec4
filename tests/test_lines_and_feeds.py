from tablekit.plans import documents, ratings, restaurants


def test_line_rules(spark):
    # Texts made up for the test.
    texts = ["a\nb\n", "ab\n\nA", "", None, "\n", "xyz"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    row = documents.line_counts(documents.text_lines(docs)).first()
    # lines: "a","b" | "ab","","A" | none | none | "" | "xyz"
    assert (row.lines, row.lines_with_a, row.lines_with_b) == (7, 2, 2)


def test_nested_type_and_coordinates(spark):
    schema = (
        "datasetid string, recordid string, record_timestamp string, "
        "fields struct<id:string, premise_name:string, premise_address1:string, premise_address2:string, "
        "premise_city:string, premise_state:string, premise_zip:string, premise_phone:string, opening_date:string, "
        "closing_date:string, type_description:string, est_group_desc:string, rpt_area_desc:string, seats:long, "
        "geolocation:array<double>>, geometry struct<type:string, coordinates:array<double>>"
    )

    # Restaurant records made up for the test.
    def rec(i, desc, geo, state="QX"):
        return ("d", str(i), "t", (str(i), "N", "A1", None, "C", state, "Z", "P", "2000-01-01", None, desc, None, None, 1, geo), None)

    rows = [
        rec(1, "1 - Restaurant", [35.0, -78.0]),
        rec(2, "Restaurant", None),
        rec(3, "1 - Food - Stand", [35.0]),
        rec(4, None, []),
        rec(5, "2 - Mobile", [1.0, 2.0], state=None),
    ]
    out = {r.datasetId: r for r in restaurants.normalize_nested(spark.createDataFrame(rows, schema)).collect()}
    assert (out["1"].type, out["1"].geoX, out["1"].geoY, out["1"].id) == ("Restaurant", 35.0, -78.0, "QX_Durham_1")
    assert (out["2"].type, out["2"].geoX) == (None, None)
    assert (out["3"].type, out["3"].geoX, out["3"].geoY) == ("Food", 35.0, None)
    assert (out["4"].type, out["4"].geoX) == (None, None)
    assert out["5"].id is None


def test_partition_profile_of_merged_feeds(spark, sf001):
    profile = restaurants.run_restaurant_partition_profile(spark, sf001).collect()
    merged = restaurants.run_merge_restaurant_feeds(spark, sf001).count()
    assert len(profile) == 4
    assert sum(r.rows for r in profile) == merged


def test_rating_lines_report(spark, sf0001, tmp_path):
    """The counts stand next to the written tables."""
    out = str(tmp_path / "lines")
    good = ratings.run_parse_rating_lines(spark, sf0001, out)
    report = spark.read.json(f"{out}/report").first()
    assert report.parsed_lines == good.count()
    assert report.parsed_lines + report.quarantined_lines == ratings.read_rating_lines(spark, sf0001).count()
