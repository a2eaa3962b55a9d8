"""Stages of the corpus pipeline on documents made up for the tests."""

import corpus_pipeline


def test_one_row_stays_of_near_duplicates_whatever_their_ids(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]),
            (5, texts[2]), (5, texts[3]), (4, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (1, texts[0]), (None, texts[1]), (5, texts[2]), (4, texts[3])}
    assert kept.count() == 4
