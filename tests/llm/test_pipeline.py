"""All stages over real documents and rows made to be odd."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_take_effect_and_bear_odd_rows(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    item = spark.read.parquet(f"{data}/benchmark.parquet").filter(F.length("text") > 150).first().text
    one = docs.filter("n_chars between 1000 and 3000").first()
    made = [(9000, one.text), (9000, one.text), (9001, item), (None, "Some words that nobody else has written. " + " ".join(f"w{k}" for k in range(60)) + "."), (9002, None), (9003, ""), (9004, " ".join(f"v{k}" for k in range(50)) + " a.b@c.example.")]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in made], docs.schema)
    docs = docs.withColumn("page", F.lit(1)).unionByName(rows, allowMissingColumns=True)
    kept = {}
    for name, stage in pipeline.STAGES:
        stage(spark, docs, data).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert docs.columns == list(pipeline.COLUMNS)
        if name == "personal data":
            assert docs.filter("doc_id = 9004").first().text.endswith(" <email>.")
    assert {9000, 9001, 9004, None} <= set(kept["quality"]) and not {9002, 9003} & set(kept["quality"])
    assert 9000 not in kept["near duplicates"] and one.doc_id in kept["near duplicates"]
    assert 9001 not in kept["benchmark passages"] and None in kept["packing"]


def test_texts_that_share_an_id_stay(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, text("a")), (1, text("b")), (0, text("a")), (2, text("c")), (2, text("c")), (None, text("d"))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in pipeline.distinct_documents(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(0, text("a")), (1, text("b")), (2, text("c")), (None, text("d"))]


def test_the_whole_run_on_odd_rows_and_on_none(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select(*pipeline.COLUMNS)
    benchmark = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        benchmark.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    found = pipeline.run(spark, f"{tmp_path}/some").select("doc_id", "length").collect()
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in found} <= known and len({r.doc_id for r in found}) > len(known) / 3
    assert all(0 < r.length <= 2048 for r in found)
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
