"""Stages of the document pipeline on rows without ids and on repeated rows."""

import corpus_pipeline


def test_near_copies_without_ids_and_repeated_rows(spark):
    # Made-up texts; equal ones are near copies, the others share no words.
    texts = {c: " ".join(f"{c}{i}" for i in range(40)) for c in "abcd"}
    rows = [(7, texts["a"]), (3, texts["a"]), (3, texts["a"]), (None, texts["a"]), (None, texts["b"]), (None, texts["c"]),
            (None, texts["c"]), (9, texts["d"]), (9, texts["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [(3, texts["a"]), (None, texts["b"]), (None, texts["c"]), (9, texts["d"])]


def _tables(spark, folder):
    """Made-up documents and labels: toxic ones hold an invented insult, some texts are odd."""
    words = lambda i, n: " ".join(f"w{(i * 7919 + k * k) % 997}" for k in range(n))
    rows = [(i, words(i, 30) + (" grobux" if i % 5 == 0 else "") + "\nThis line stands in every document.", "en", f"s{i % 3}", 0, "kept")
            for i in range(200)]
    rows += [(500, None, None, None, None, "kept"), (501, "", "en", None, 0, "kept"), (3, *rows[3][1:]), (None, words(900, 25), "en", "s1", 0, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(200)], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_every_stage_and_the_whole_run(spark, tmp_path):
    folder = str(tmp_path)
    docs = _tables(spark, folder)
    clean = corpus_pipeline.drop_toxic(spark, docs, folder).collect()
    assert clean[0].asDict().keys() == set(docs.columns) and {r.score for r in clean} == {"kept"}
    bad = [r.doc_id for r in clean if "grobux" in (r.text or "")]
    assert len(bad) <= 2 and len(clean) >= 160 and {500, 501, None} <= {r.doc_id for r in clean}

    lines = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    assert lines.columns == docs.columns
    holding = [r.doc_id for r in lines.collect() if "every document" in r.text]
    assert holding == [199] and lines.count() == docs.count()

    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert max(r["count"] for r in mixed.where("doc_id != 3").groupBy("doc_id").count().collect()) <= 3

    tokens = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all((len(r.token_ids) == 0) == (r.doc_id in (500, 501)) for r in tokens)

    result = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(result) <= 3 * docs.count() and not [r for r in result if r.doc_id in bad[2:]]


def test_stages_take_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    docs = _tables(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
