"""The corpus pipeline, stage by stage, over small made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(7)
    words = ["the", "house", "river", "stone", "walks", "under", "bright", "morning", "letter", "garden", "paper",
             "window", "silver", "summer", "little", "brother", "carries", "bread", "winter", "market"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(30)
    clean = {i: prose(120) for i in range(6)}
    rows = [(i, t, "en", "a" if i < 4 else None, len(t)) for i, t in clean.items()]
    rows += [rows[0], (None, clean[3][::-1], "en", "b", 1), (None, prose(90), "en", "b", 1),  # a repeated row, no ids
             (2, prose(100), "en", "a", 1),  # a repeated id
             (20, prose(50) + " " + passage + " " + prose(50), "en", "a", 1), (21, None, None, "a", None),
             (22, "12 34 !?", None, "a", 8)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = sorted((r["doc_id"] for r in docs.collect()), key=str)
    assert kept["language"] == sorted([*range(6), 0, 2, 20, None, None], key=str)
    assert kept["near_dedup"] == sorted([*range(6), 2, 20, None, None], key=str)
    assert kept["decontamination"] == sorted([*range(6), 2, None, None], key=str)
    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    taken = mix.groupBy(F.col("source")).agg(F.sum("words").alias("words")).collect()
    size = sum(len(r["text"].split()) for r in docs.collect())
    assert sum(r["words"] for r in taken) <= size + 3
    assert mix.where("doc_id is null").count() > 0
    assert mix.groupBy("doc_id", "shard", "position").count().where("count > 1").isEmpty()


def test_stages_take_any_other_columns_and_long_or_no_texts(spark, odd_documents, no_documents, tmp_path):
    names = ["runs", "spans", "score", "removed_lines", "size", "_key", "item_id", "shard", "Words"]
    spark.createDataFrame([(1, "word " * 20)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_documents, no_documents):
        docs = docs.select(*corpus_pipeline.KNOWN, *[F.lit(i).alias(n) for i, n in enumerate(names)])
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            kept = names if name != "mixing" else [n for n in names if n.lower() not in ("shard", "words")]
            assert set(docs.columns) <= {*out.columns, "Words"}
            assert {tuple(r) for r in out.select(*kept).collect()} <= {tuple(names.index(n) for n in kept)}


def test_unlearned_languages_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = [  # made-up sentences
        "Сегодня утром я пошёл в магазин, чтобы купить хлеб и молоко для всей семьи.",
        "今天早上我去商店为全家买了面包和牛奶。",
        "ذهبت هذا الصباح إلى المتجر لشراء الخبز والحليب لجميع أفراد الأسرة",
        "Dzisiaj rano poszedłem do sklepu, żeby kupić chleb i mleko dla całej rodziny.",
        "Tänä aamuna menin kauppaan ostamaan leipää ja maitoa koko perheelle.",
        "asdkjh qwlekj zxmcnb qpwoei alskdj zmxnbc qowieu"]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    kept = corpus_pipeline.identify_language(spark, docs.union(more), "")
    assert kept.where("doc_id < 0").collect() == []
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
