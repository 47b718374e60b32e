import os

from pyspark.sql import functions as F

from wicketry.llm.language_id import identify_languages, train, visible_text
from wicketry.llm.tables import read_table


def test_visible_text():
    page = "<head><title>no</title></head><script>var a='<p>';</script><p>Tom &amp; <b>Ann</b><!-- no --></p>"
    assert visible_text(page).split() == ["Tom", "&", "Ann"]
    assert visible_text(None) == ""


def test_held_out_documents_and_missing_evidence(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    languages, model = train(docs.where(~held_out))
    asked = docs.where(held_out & (F.length("text") > 200))
    pages = asked.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                         F.concat(F.lit("<p>"), "text").alias("html"))
    odd = spark.createDataFrame([(-1, "https://a.example.org/de/x", None), (-1, "https://a.example.org/de/x", None), (None, None, None)],
                                "page_id bigint, url string, html string")
    found = identify_languages(pages.union(odd), languages, model)
    both = found.join(asked, found["page_id"] == asked["doc_id"]).select(found["text_lang"], found["lang"].alias("fused"), asked["lang"])
    right = both.agg(F.avg((F.col("text_lang") == F.col("lang")).cast("int")), F.avg((F.col("fused") == F.col("lang")).cast("int"))).first()
    assert right[0] > 0.95 and right[1] > 0.9
    assert found.where("page_id is null or page_id = -1").where("lang is not null").count() == 3
    assert identify_languages(pages.limit(0), languages, model).count() == 0


def test_declared_language_and_site_decide_where_the_text_cannot(spark):
    docs = spark.createDataFrame([("the house is there", "en"), ("das Haus ist dort", "de")] * 20, "text string, lang string")
    languages, model = train(docs)
    german = [(i, f"https://w{i % 3}.beispiel.example/{i}", '<html lang="de"><p>das Haus ist dort') for i in range(30)]
    english = [(50 + i, f"https://e{i % 3}.sample.test/{i}", '<html lang="en"><p>the house is there') for i in range(30)]
    silent = [(100, "https://w9.beispiel.example/", "<p>42</p>"), (101, None, '<html lang="de"><p>42</p>')]
    pages = spark.createDataFrame(german + english + silent, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["lang"] for r in identify_languages(pages, languages, model).collect()}
    assert found[100] == found[101] == "de" and found[50] == "en"


def test_a_language_of_one_document_in_ten_thousand_is_known(spark):
    common = spark.range(20_000).select(F.concat(F.lit("the house is there "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([("talo on tuolla", "fi"), ("vene on järvellä", "fi")], "text string, lang string")
    languages, model = train(common.union(rare), max_documents=100)
    assert languages == ["en", "fi"]
    pages = spark.createDataFrame([(1, None, "<p>talo on järvellä, vene on tuolla")], "page_id bigint, url string, html string")
    assert identify_languages(pages, languages, model).first()["text_lang"] == "fi"
