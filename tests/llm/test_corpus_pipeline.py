import corpus_pipeline
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    shared = prose(999, 80)
    rows = [(i, f"{prose(i, 150)} {shared if i in (3, 4) else ''}", "en", "web", 0) for i in range(40)]
    rows += [(100, rows[5][1], "en", "web", 0), (101, None, None, None, None), (102, "12 34", "en", None, 0), (103, "buy now " * 90, "en", "web", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept) == set(range(40))
    assert shared[20:-20] not in kept[3] + kept[4] and kept[5] == rows[5][1]


def test_one_document_stays_of_near_duplicates_without_ids(spark):
    texts = [prose(i, 300) for i in range(4)]
    near = texts[1] + " more"
    rows = [(7, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, near), (None, texts[2]), (8, texts[3]), (8, texts[3] + " more")]
    docs = spark.createDataFrame([(i, text, "en", "web", 0) for i, text in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"].removesuffix(" more")) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, texts[0]), (None, texts[1]), (None, texts[2]), (8, texts[3])], key=str)


def test_empty_input_gives_no_pieces(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_the_language_of_a_text_is_told_once(spark):
    docs = spark.createDataFrame([(i, prose(i, 50), "en", "web", 0) for i in range(5)], SCHEMA)
    told = corpus_pipeline.identify_language(spark, docs, "")
    assert told.count() == 5
    assert told._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
