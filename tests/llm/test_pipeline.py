"""The stages from raw documents to packed sequences, on made-up rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, sentence

#: Columns that the documents have beside the usual ones, named like columns of the stages.
MORE = ["host", "kept", "size", "rank", "task", "count", "row", "hits", "dropped", "repeated", "digest", "class_id", "sequence_id", "offset"]


def test_stages(spark, documents, scratch):
    item = sentence(1, 14)
    clean = [sentence(i, 90) for i in range(10, 30)]
    copies = [clean[0], clean[1] + " more", clean[2].upper()]
    private = sentence(40, 60) + "\nWrite to jane.doe@example.com about it.\n" + sentence(41, 10)
    texts = clean + copies + [sentence(2, 60) + " " + item + " " + sentence(3, 60), private, "too short", "all the same words " * 60] + ODD_TEXTS
    docs = documents(texts).select("*", *(F.lit(7).alias(x) for x in MORE))
    docs = docs.union(docs.filter("doc_id = 5"))  # a repeated row
    docs = docs.union(docs.filter("doc_id = 6").withColumn("source", F.lit(None).cast("string")).withColumn("doc_id", F.lit(900)).withColumn("text", F.lit(sentence(50, 80))))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i1", item), ("i2", None), ("i3", "")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    n = len(clean)
    left = sorted([*range(n), n + len(copies) + 1, 900])
    copied, passage = [n, n + 1, n + 2], [n + len(copies)]
    expected = [sorted([*left, 5, *copied, *passage]), sorted([*left, *passage]), left, left]
    now = spark.read.parquet(f"{scratch}/documents.parquet")
    for i, ((_, stage), ids) in enumerate(zip(corpus_pipeline.STAGES, expected)):
        stage(spark, now, scratch).write.parquet(f"{scratch}/{i}")
        now = spark.read.parquet(f"{scratch}/{i}")
        assert now.columns == docs.columns
        assert sorted(r.doc_id for r in now.select("doc_id").collect()) == ids
    kept = {r.doc_id: r.text for r in now.collect()}
    assert [kept[i] for i in range(n)] == clean
    changed = kept[n + len(copies) + 1]
    assert "jane.doe" not in changed and changed.startswith(private[:200])

    packed = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == left
    assert packed.filter("length > 4096 or offset + length > 4096").count() == 0


def test_empty_tables(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
