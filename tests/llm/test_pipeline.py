"""Steps of the corpus pipeline on documents without an id and with repeated ones."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def _texts(n):
    rng = random.Random(11)
    return [" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(n)]


def _sorted(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_document_of_each_group_stays(spark, make_docs):
    a, b, c, d, e, f = _texts(6)
    alone = [(None, a), (None, b), (5, c), (5, d)]
    copies = [(None, b), (5, c), (4, e), (5, e.upper()), (None, e), (6, f), (6, f.upper())]
    docs = make_docs(alone + copies)
    got = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    kept = _sorted(got)
    assert sorted((str(i), t.lower()) for i, t in kept) == sorted((str(i), t) for i, t in [*alone, (4, e), (6, f)])
    assert (4, e) in kept


def test_benchmark_texts_go_with_or_without_an_id(spark, make_docs, tmp_path):
    item, a, b, c = _texts(4)
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_docs([(None, f"{a} {item}"), (None, a), (7, f"{b} {item}"), (7, b), (8, c), (8, c)])
    got = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert _sorted(got) == sorted([(None, a), (7, b), (8, c), (8, c)], key=str)


def test_documents_of_which_only_white_space_is_left_go(spark, make_docs):
    rows = [(1, "a\nb\nc"), (2, "\na\nb\nc\n \t"), (3, "x\na\nb\nc"), (4, "\n"), (5, None), (None, "a\nb\nc")]
    got = corpus_pipeline.drop_repeated_lines(spark, make_docs(rows), "")
    kept = _sorted(got)
    assert len(kept) == 4 and {(3, "x"), (4, "\n"), (5, None)} < set(kept) and ({(1, "a\nb\nc"), (None, "a\nb\nc")} & set(kept))
    counted = corpus_pipeline.drop_repeated_lines(spark, make_docs(rows).withColumn("n_chars", F.length("text").cast("long")), "")
    assert counted.where("n_chars <> length(text)").isEmpty() and counted.schema["n_chars"].dataType.simpleString() == "bigint"


def test_columns_named_like_inner_ones_stay(spark, make_docs, tmp_path):
    a, b = _texts(2)
    spark.createDataFrame([("1", b)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = [corpus_pipeline.ROW, "doc", "_row"]
    docs = make_docs([(1, a), (1, a), (2, b)]).withColumns({n: F.lit(n) for n in names}).withColumn("lang", F.monotonically_increasing_id().cast("string"))
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.drop_benchmark_texts):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in got.collect()} == {tuple(names)}
    assert corpus_pipeline.keep_one_of_each(spark, docs, "").count() == 2


def test_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == len(set(names)) == 5
    good = corpus_pipeline.keep_good(spark, docs, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = {r.doc_id: r.quality for r in labels.collect()}
    kept = {r.doc_id for r in good.collect()}
    right = sum((i in kept) == (q == 1) for i, q in judged.items())
    assert good.columns == docs.columns and right >= 0.9 * len(judged)
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.columns[:2] == ["doc_id", "piece"] and 0 < pieces.select("doc_id").distinct().count() <= len(kept)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
