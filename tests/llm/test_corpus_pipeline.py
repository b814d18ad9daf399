"""The stages together, on documents made up for the test."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, prose):
    copy, passage = prose(200), prose(120)
    texts = [copy, copy.replace(" ", "  "), copy + " again", prose(90) + passage, passage + prose(90), prose(300), None, "123", prose(40)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, "")
        assert done.columns == docs.columns, name
        docs = done.checkpoint()
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 4, 5, 8], [0, 2, 3, 4, 5, 8], [0, 3, 4, 5, 8], [0, 3, 4, 5, 8]]
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    assert passage[50:450] not in rows[3]["text"] + rows[4]["text"] and rows[5]["text"] == texts[5]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(rows)


def test_odd_corpora_lose_no_clean_document(spark, prose):
    texts = [prose(80) for _ in range(6)]
    schema = "doc_id long, text string, lang string, score string, accepted int, doc long"
    rows = [(None if i % 2 else i, t, "en", f"own {i}", i, i) for i, t in enumerate(texts)]
    for labelled in (True, False):
        docs = spark.createDataFrame([r if labelled else (*r[:2], None, *r[3:]) for r in rows], schema)
        want = sorted(map(tuple, docs.collect()), key=str)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").checkpoint()
            assert sorted(map(tuple, docs.collect()), key=str) == want, name


def test_an_empty_corpus_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0 and "sequence_id" in docs.columns
