"""Jobs fed through the text formats give the same answers as from Parquet tables."""

from pyspark.ml.linalg import SparseVector, DenseVector
from pyspark.sql import functions as F

from tablekit.plans import orders, people, points, ratings, restaurants
from tablekit.sources.files import read_csv, read_json, read_libsvm, read_table, read_text_lines
from tests.oracle import assert_same_rows, spark_frame


NULL = "\\N"


def _csv(df, path):
    # Keep outer spaces (names with outer spaces are data) and mark nulls apart from empty text.
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL)
        .csv(path)
    )
    return path


def test_orders_from_csv_with_inferred_types(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "shop_orders")
    path = _csv(source, str(tmp_path / "orders"))
    from_csv = read_csv(spark, path, infer_types=True, nullValue=NULL)
    assert dict(from_csv.dtypes)["quantity"] == "int"
    assert_same_rows(orders.order_summary(from_csv), spark_frame(orders.order_summary(source)))


def test_flat_feed_from_csv_as_text(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "restaurant_flat")
    path = _csv(source, str(tmp_path / "flat"))
    from_csv = read_csv(spark, path, nullValue=NULL)
    assert set(t for _, t in from_csv.dtypes) == {"string"}
    assert_same_rows(restaurants.normalize_flat(from_csv), spark_frame(restaurants.normalize_flat(source)))


def test_people_from_json(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "people")
    source.write.json(str(tmp_path / "people"))
    from_json = read_json(spark, str(tmp_path / "people"))
    assert dict(from_json.dtypes)["age"] == "bigint"
    assert_same_rows(people.explore_people(from_json), spark_frame(people.explore_people(source)))


def test_nested_feed_from_json(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "restaurant_nested")
    source.write.json(str(tmp_path / "nested"))
    from_json = read_json(spark, str(tmp_path / "nested"))
    assert_same_rows(restaurants.normalize_nested(from_json), spark_frame(restaurants.normalize_nested(source)))


def test_rating_lines_from_text(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "rating_lines")
    source.write.text(str(tmp_path / "ratings"))
    lines = read_text_lines(spark, str(tmp_path / "ratings"))
    assert_same_rows(ratings.ratings_from_lines(lines), spark_frame(ratings.ratings_from_lines(source)))


def test_points_from_libsvm_files(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "point_lines")
    source.write.text(str(tmp_path / "points"))
    parsed = points.read_libsvm_points(source)
    size = parsed.first().size
    from_files = read_libsvm(spark, str(tmp_path / "points"), num_features=size)

    def as_rows(df):
        out = []
        for r in df.collect():
            v = r.features
            if isinstance(v, DenseVector):
                v = SparseVector(len(v), {i: x for i, x in enumerate(v) if x != 0})
            out.append((r.label, tuple(int(i) for i in v.indices), tuple(float(x) for x in v.values)))
        return sorted(out)

    ours = sorted((r.label, tuple(r.indices), tuple(r["values"])) for r in parsed.collect())
    assert ours == as_rows(from_files)


def test_rename_and_drop_take_names_literally(spark):
    from tablekit.operators.reshape import drop_columns, rename_columns

    # Column names with dots and hyphens, made up for the test.
    df = spark.createDataFrame([(1, 2, 3)], "`GEO.id` int, `GEO.display-label` int, b int")
    renamed = rename_columns(df, {"GEO.id": "b", "b": "GEO.id", "absent": "x"})
    assert renamed.columns == ["b", "GEO.display-label", "GEO.id"]
    assert tuple(renamed.first()) == (1, 2, 3)
    assert drop_columns(df, "GEO.display-label", "absent").columns == ["GEO.id", "b"]


def test_partition_profile(spark, sf001):
    from tablekit.operators.partitions import partition_profile, spread_rows

    df = spread_rows(read_table(spark, sf001, "people"), 4)
    profile = partition_profile(df).collect()
    assert len(profile) == 4
    assert sum(r.rows for r in profile) == df.count()
    assert max(r.rows for r in profile) - min(r.rows for r in profile) <= 1


def test_line_counts_from_text_files(spark, sf001, tmp_path):
    from tablekit.plans import documents

    docs = read_table(spark, sf001, "documents")
    # None of these texts is empty or ends with a newline, so a text file holds the same lines.
    assert docs.where((F.col("text") == "") | F.col("text").endswith("\n")).count() == 0
    docs.select("text").write.text(str(tmp_path / "docs"))
    from_files = documents.line_counts(read_text_lines(spark, str(tmp_path / "docs")))
    assert tuple(from_files.first()) == tuple(documents.run_line_counts(spark, sf001).first())


def test_multiline_nested_json(spark, tmp_path):
    # A multi-line shipment document made up for the test.
    doc = """{
      "shipmentId": 1, "date": "2019-04-02",
      "supplier": {"name": "Supply Co", "city": "Kel", "state": "QX", "country": "Nowhere"},
      "books": [{"title": "Os", "qty": 2}, {"title": "Var", "qty": 5}]
    }"""
    path = tmp_path / "shipment.json"
    path.write_text(doc)
    df = read_json(spark, str(path), multiline=True)
    rows = df.select("shipmentId", F.col("supplier.city").alias("city"), F.inline("books")).collect()
    assert sorted((r.shipmentId, r.city, r.title, r.qty) for r in rows) == [(1, "Kel", "Os", 2), (1, "Kel", "Var", 5)]


def test_weather_from_csv_with_declared_schema(spark, sf001, tmp_path):
    from tablekit.plans import weather

    source = weather.read_weather(spark, sf001)
    path = _csv(source, str(tmp_path / "weather"))
    declared = read_csv(spark, path, schema=weather.WEATHER_SCHEMA, nullValue=NULL)
    assert dict(declared.dtypes)["windy"] == "string"
    assert_same_rows(weather.score_weather(declared), spark_frame(weather.score_weather(source)))
