"""All stages of the corpus pipeline on a small corpus made up for the test."""

import corpus_pipeline
from tests.llm.documents import prose


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    passage = prose(900, 60)
    texts = {k: prose(k, 80) for k in range(1, 60)}
    texts |= {60: texts[1], 61: texts[2].replace(" ", "  "), 62: "12 ?!", 63: None, 64: f"{passage} {prose(64, 30)}"}
    texts |= {65: " ".join([prose(3000, 400), "end"]), 66: " ".join([prose(3000, 400), "stop"]), 67: prose(67, 9000)}
    rows = [(k, v, None if k == 5 else "aa", "x", len(v or "")) for k, v in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    gone, left = {}, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        now = {r.doc_id: r.lang for r in docs.collect()}
        gone[name], left = left - set(now), set(now)
        assert now[5] == "aa"
    assert gone == {"language": {62, 63}, "exact copies": {60, 61}, "near copies": {66}, "benchmarks": {64}}
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == left and packed.groupby("sequence_id").length.sum().max() <= 4096
    assert (packed[packed.doc_id == 67].sort_values("piece").length[:-1] == 4096).all()


def test_documents_get_their_language_without_a_join(spark, tmp_path):
    rows = [(k, prose(k, 30), "aa" if k % 2 else None, "x", k) for k in range(20)] + [(None, "12", None, "x", 0), (20, "12", "aa", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    found = corpus_pipeline.in_a_language(spark, docs, str(tmp_path))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    kept = [(*row[:2], "aa" if row[0] is not None else None, *row[3:]) for row in rows[:-1]]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, kept))
