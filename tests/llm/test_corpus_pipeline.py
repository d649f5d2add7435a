import corpus_pipeline
from tests.llm.samples import documents, odd_documents, prose

BENCHMARK = prose(900, 30)


def corpus(spark):
    """Made-up documents with a copy, a near copy, a shared passage and a test passage."""
    texts = [prose(i, 120) for i in range(40)]
    texts += [texts[0], texts[1].replace(texts[1].split()[50], "changed", 1)]
    texts += [prose(50, 80) + " " + prose(60, 70), prose(51, 80) + "\n" + prose(60, 70)]
    texts += [prose(52, 100) + " " + BENCHMARK, "12 34 56", None]
    return documents(spark, texts)


def write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    docs = corpus(spark)
    write_tables(spark, tmp_path, docs)
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r.doc_id: r for r in docs.collect()})
        if number < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = set(range(47))
    assert set(kept[0]) == everything - {45, 46}
    assert set(kept[1]) == set(kept[0]) - {40, 41}
    shared = prose(60, 70)
    assert set(kept[2]) == set(kept[1])
    assert sum(shared in kept[2][i].text for i in (42, 43)) == 1
    assert all(r.n_chars == len(r.text) for r in kept[2].values())
    assert set(kept[3]) == set(kept[2]) - {44}
    assert {i: r.copies for i, r in kept[4].items()} == dict.fromkeys(kept[3], 1)


def test_odd_rows_and_empty_tables_pass_through(spark, tmp_path):
    odd = odd_documents(spark)
    write_tables(spark, tmp_path / "odd", odd)
    assert 0 < corpus_pipeline.run(spark, str(tmp_path / "odd")).count() <= odd.count()
    write_tables(spark, tmp_path / "none", odd.limit(0))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
