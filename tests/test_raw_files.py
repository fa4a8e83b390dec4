"""Raw files, made up for the test, loaded into typed tables."""

import pytest

from tablekit.plans.raw_files import load_raw_files


def test_text_survives_and_order_is_kept(spark, tmp_path):
    (tmp_path / "books.csv").write_text(
        'id,authorId,title,releaseDate,link\n1,,"Á ""quoted"", \ntitle ",1/2/03,x\n2,7, spaced ,,back\\slash\n', encoding="utf-8"
    )
    labels = {"train": tmp_path / "train.csv", "test": tmp_path / "test.csv"}
    labels["train"].write_text("n_interactions\n5\n1\n3\n")
    labels["test"].write_text("n_interactions\n9\n2\n")
    paths = {"books": str(tmp_path / "books.csv"), "interaction_labels": {k: str(v) for k, v in labels.items()}}
    out = str(tmp_path / "tables")
    report = load_raw_files(spark, paths, out)
    assert {tuple(r) for r in report.collect()} == {("books", "csv", 2), ("interaction_labels", "csv", 5)}
    books = [tuple(r) for r in spark.read.parquet(f"{out}/books.parquet").orderBy("id").collect()]
    assert books == [(1, None, 'Á "quoted", \ntitle ', "1/2/03", "x"), (2, 7, " spaced ", None, "back\\slash")]
    loaded = spark.read.parquet(f"{out}/interaction_labels.parquet")
    assert [r.n_interactions for r in loaded.where("split = 'train'").collect()] == [5, 1, 3]
    assert [r.n_interactions for r in loaded.where("split = 'test'").collect()] == [9, 2]
    with pytest.raises(Exception, match="already exists"):
        load_raw_files(spark, paths, out)
