from tablekit import cli


def test_runs_a_job(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "summary")
    assert cli.main(["county_growth", sf0001, out]) == 0
    rows = spark.read.parquet(out).count()
    assert rows == spark.read.parquet(f"{sf0001}/county_population.parquet").count()
    assert f"county_growth: {rows} rows" in capsys.readouterr().out


def test_partitions_are_the_callers_choice(spark, sf0001, tmp_path):
    out = str(tmp_path / "profile")
    assert cli.main(["restaurant_partition_profile", sf0001, out, "--partitions", "7"]) == 0
    assert spark.read.parquet(out).count() == 7


def test_runs_a_job_on_raw_files(spark, tmp_path):
    # Features and labels made up for the test, in files of their own for each part.
    raw = []
    for part in ("train", "test"):
        features, labels = tmp_path / f"features-{part}.csv", tmp_path / f"labels-{part}.csv"
        features.write_text("visits,minutes,pages,age_days,mobile,score\n" + "".join(f"{n}.5,2.0,{n},4,0,1.0\n" for n in range(9)))
        labels.write_text("n_interactions\n" + "".join(f"{3 * n}\n" for n in range(9)))
        raw += ["--raw", f"interaction_features/{part}={features}", "--raw", f"interaction_labels/{part}={labels}"]
    out = str(tmp_path / "predictions")
    assert cli.main(["forest_regression_predictions", str(tmp_path / "tables"), out, *raw]) == 0
    assert sorted(r.label for r in spark.read.parquet(out).collect()) == [3.0 * n for n in range(9)]
