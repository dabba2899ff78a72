"""The corpus pipeline, stage by stage, on a small table that the test writes."""

import random

import corpus_pipeline
from tests.llm.samples import SCHEMA, near_copies, odd_texts, sentence


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    """Made-up insults mark the toxic documents."""
    rng = random.Random(7)
    texts = [sentence(rng, 50) for _ in range(300)]
    toxic = [i % 5 == 0 for i in range(300)]
    texts = [t + " grolk vennish grolk" if bad else t for t, bad in zip(texts, toxic)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, *odd_texts(), *near_copies(groups=3)])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = [{r[0] for r in rows}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}.parquet")
        docs = spark.read.parquet(f"{scratch}/{name}.parquet")
        kept.append({r["doc_id"] for r in docs.collect()})
    clean = {i for i, bad in enumerate(toxic) if not bad}
    unlike = {i for i, t, *_ in rows if not any(c.isalpha() for c in t or "") or set(t) == {"x"} and len(t) > 1}
    short = {i for i, t, *_ in rows if t and len(t) < 30}
    assert unlike <= kept[0] - kept[1] <= unlike | short
    assert kept[1] - kept[2] == {i for i, bad in enumerate(toxic) if bad}
    assert kept[3] == kept[2] and clean <= kept[4] < kept[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r["doc_id"] for r in packed.collect()} == kept[4]
    assert corpus_pipeline.run(spark, scratch).count() == packed.count()


def test_one_row_of_a_group_stays_without_unique_ids(spark, scratch):
    rng = random.Random(2)
    first, second = sentence(rng, 30), sentence(rng, 30)
    rows = [(i, t, "en", "web", len(t)) for i, t in [(1, first), (1, first), (None, first), (None, second), (None, second)]]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted(r["text"] for r in kept.collect()) == sorted([first, second])


def test_empty_tables_and_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "some words of text", "en", 7, "x")], "doc_id bigint, text string, lang string, n_lines int, dropped_lines string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            if stage is not corpus_pipeline.without_toxic:  # without labels every score is 0.5
                assert [tuple(r) for r in stage(spark, rows, scratch).collect()] == [tuple(r) for r in rows.collect()]
        assert corpus_pipeline.packed(spark, rows, scratch).count() == rows.count()
