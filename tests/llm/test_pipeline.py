import os

import corpus_pipeline


def test_each_stage_keeps_clean_documents(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, root)
        assert found.columns == (docs.columns if name != "encoding" else ["doc_id", "ids"])
        found.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.5 * left[0] and docs.where("size(ids) = 0").count() == 0


def test_all_documents_stay_without_labels(spark, run_dir):
    spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{run_dir}/labels.parquet")
    docs = spark.createDataFrame([(1, "a b", "clash"), (2, None, None), (2, None, None)], "doc_id long, text string, score string")
    assert sorted(corpus_pipeline.good_documents(spark, docs, run_dir).collect(), key=str) == sorted(docs.collect(), key=str)


def test_stages_take_odd_rows(spark, scratch):
    # Made up: names that the operators use themselves, rows without a text, a repeated row, equal texts and one very long text.
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clash = "kept boolean, score string, component_id long, word string, row int"
    rows = [(1, None), (2, ""), (3, "one clean line of text"), (3, "one clean line of text"), (4, "one clean  line of text"), (5, "on and on it went " * 20_000)]
    docs = spark.createDataFrame([(*row, False, "x", 7, None, 0) for row in rows], f"doc_id long, text string, {clash}")
    want = {"exact_dedup": {1, 4, 5}, "near_dedup": {1, 2, 3, 5}, "decontamination": {1, 2, 3, 4, 5}, "encoding": {1, 2, 3, 4, 5}}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, root)
        kept = {row["doc_id"] for row in found.select("doc_id").collect()}
        assert kept == want.get(name, kept) and kept <= {1, 2, 3, 4, 5}, name
        assert found.columns == (docs.columns if name != "encoding" else ["doc_id", "ids"])
        assert stage(spark, docs.limit(0), root).count() == 0, name
