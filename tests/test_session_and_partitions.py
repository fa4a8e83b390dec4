from tablekit.plans.points import read_libsvm_points, split_points
from tablekit.session import fresh_dir, shared_dir


def test_fresh_dirs_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_split_does_not_depend_on_the_layout(spark):
    # Points made up for the test.
    lines = spark.range(500).selectExpr("concat(id % 4, ' 1:', id, ' 3:', id % 7) AS value")
    parts = []
    for partitions in (2, 8):
        points = read_libsvm_points(lines.repartition(partitions))
        train, test = split_points(points, 0.7, seed=7)
        assert train.count() + test.count() == 500
        parts.append(sorted(map(tuple, train.select("label", "indices", "values").collect())))
    assert parts[0] == parts[1]
    assert 300 < len(parts[0]) < 400
