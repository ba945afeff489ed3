"""Stages of the corpus pipeline on rows with null and repeated ids. Texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

QUESTION = "Anna buys 12 apples and gives 5 of them to Peter, how many apples does Anna have left?"
COLUMNS = "doc_id long, text string, lang string, source string"


def test_one_document_of_each_group_is_kept_whatever_its_id(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(40)]
    ids = [None] * 20 + [7] * 10 + list(range(100, 110))
    rows = [(i, t, "en", "a") for i, t in zip(ids, texts)]
    copies = [(None, texts[0], "en", "b"), (3, texts[1], "en", "a"), (7, texts[25], "en", "a"), (None, texts[35], "en", "a")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    expected = dict(zip(texts, ids)) | {texts[1]: 3}
    assert len(kept) == len(texts)
    assert {r.text: r.doc_id for r in kept} == expected


def some_documents():
    """Clean ones of different words, insulting ones, copies, a leak and a credential."""
    rng = random.Random(9)
    plain = lambda n: " ".join(rng.choice("river stone paper light table green walk slow over under".split()) + str(rng.randrange(900)) for _ in range(n))
    clean = [plain(60) for _ in range(120)]
    toxic = [f"{plain(20)} you worthless idiot {plain(20)} shut up moron" for _ in range(60)]
    rows = [(i, t, "en", "a") for i, t in enumerate(clean + toxic)]
    rows += [(500, clean[3], "en", "b"), (501, f"{clean[4]} {QUESTION.upper()}", "en", "a"), (502, None, None, None)]
    return rows, len(clean)


def test_all_stages_take_effect(spark, tmp_path):
    """Extra columns have the names that stages use for their own."""
    rows, clean = some_documents()
    docs = spark.createDataFrame(rows, COLUMNS)
    for name in ("text_hash", "first_id", "leak_id", "place", "row", "id", "hash", "component", "score"):
        docs = docs.withColumn(name, docs.doc_id)
    labels = [(i, 1, int(i >= clean)) for i in range(180) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    kept = {r.doc_id: list(r.token_ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept.keys() == {*range(clean), 502}
    assert kept[502] == [] and all(kept[i] for i in range(clean))
