from pyspark.sql import functions as F

from jobtrace.llm import language_id


def test_held_out_documents_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = language_id.identify(docs.filter("held"), language_id.learn_profiles(docs.filter("not held"))).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all() and "text" not in found


def test_odd_texts(spark):
    rows = [("en", "the cat and the hat"), ("de", "der Hund und die Straße"), (None, "nothing learnt"), ("fr", None), ("xx", "123")]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    asked = ["THE HAT", "die Straße", None, "", "12 34 !?", "\u4e2d\u6587", "the hat " * 30_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(asked)], "id int, text string, score int")
    found = {r.id: r for r in language_id.identify(docs, profiles).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert [found[i].score for i in (2, 3, 4)] == [0, 0, 0]
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
