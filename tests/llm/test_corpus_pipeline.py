import corpus_pipeline
from rillet.llm import decontamination


def test_each_stage_keeps_its_promises(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    rows = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns, name
        rows.append(docs.count())
        if name == "near-duplicates":
            assert corpus_pipeline.simhash.near_duplicates(docs).groupBy("cluster").count().where("count > 1").isEmpty()
        if name == "benchmark decontamination":
            items = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
            assert decontamination.find_passages(docs, items).where("found.n_hit > 0").isEmpty()
    assert rows[0] > rows[1] > rows[2] == rows[3] == rows[4] > 0.5 * rows[0]
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() == rows[-1]
