"""The stages of the corpus pipeline, one after the other, on a small table with odd rows."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    twice = docs.unionByName(docs.where("doc_id < 40")).unionByName(spark.createDataFrame([(None, "no id here at all", "en", None, 17)] * 2, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, twice, odd_dir)
        assert after.columns == docs.columns, name
        assert after.count() >= 0.85 * docs.count(), name
    unique = corpus_pipeline.one_of_each_group(spark, twice, odd_dir)
    assert unique.where("text = 'no id here at all'").count() == 1
    assert unique.count() == unique.select("doc_id").distinct().count()


def test_groups_do_not_depend_on_ids(spark):
    words = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc"]
    rows = [(1, words[0]), (1, words[1]), (None, words[2]), (None, f"{words[2]} more"), (2, f"{words[0]} more")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text[0] for r in kept) == ["a", "b", "c"]


def test_run_returns_documents_with_their_places(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).select("doc_id", "mix_slot", "mix_place").collect()
    places = [(r.mix_slot, r.mix_place) for r in rows]
    assert rows and places == sorted(places) and len(set(places)) == len(places)
