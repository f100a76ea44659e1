"""The corpus jobs and the whole pipeline over landed tables made up for the tests, odd and empty ones too."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfeed.llm import jobs, language_id, quality_neighbours, url_rules
from tallyfeed.llm.work import balanced_sample
from tallyfeed.session import new_work_dir

PASSAGE = " ".join(f"exam{i}" for i in range(40))


def words(seed, n=60, pool="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(pool, k=rng.randint(2, 7))) for _ in range(n))


def texts():
    """Texts in two alphabets; some are shouted junk, some abusive, and some hold a benchmark passage."""
    out = []
    for i in range(240):
        text = words(i, pool="abcdefghij" if i % 2 else "klmnopqrstu")
        if i % 5 == 0:
            text = text.upper().replace(" ", "!! ")
        elif i % 5 == 1:
            text = " ".join(w + (" vilewretch" if k % 9 == 4 else "") for k, w in enumerate(text.split()))
        out.append(text)
    out += [out[2], out[2] + " more", words(900) + " " + PASSAGE, None, "", "\n", "x" * 700_000, "word " * 150_000]
    return out


def land(spark, empty=False):
    root = new_work_dir(spark, "corpus")
    rows = [(i, t, "one" if i % 2 else "two", "web", "x") for i, t in enumerate(texts())]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, _row_key string"),
        "labels": ([(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(240)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(7, PASSAGE), (8, None), (7, PASSAGE)], "item_id long, text string"),
        "pages": ([(1, "http://a.example.org/es/1", "<p>Hi</p>"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (table, schema) in tables.items():
        df = spark.createDataFrame(table, schema)
        (df.limit(0) if empty else df).coalesce(2).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def root(spark):
    return land(spark)


JOBS = {
    "near duplicates": (jobs.near_duplicate_documents, "documents"), "quality": (jobs.document_quality, "documents"),
    "rules": (jobs.document_rules, "documents"), "toxicity": (jobs.document_toxicity, "documents"),
    "tokens": (jobs.document_tokens, "documents"), "languages": (jobs.document_languages, "documents"),
    "contamination": (jobs.benchmark_contamination, "documents"), "drawn": (jobs.benchmark_like_documents, "documents"),
    "urls": (jobs.page_urls, "pages"), "articles": (jobs.page_articles, "pages"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_jobs_give_every_row_of_any_table(spark, root, name):
    job, table = JOBS[name]
    key = "page_id" if table == "pages" else "doc_id"
    got = [r[0] for r in job(spark, root).select(key).collect()]
    assert sorted(got) == sorted(r[0] for r in spark.read.parquet(f"{root}/{table}.parquet").select(key).collect())


def test_jobs_on_empty_tables(spark):
    empty = land(spark, empty=True)
    for job, _ in [*JOBS.values(), (jobs.document_licenses, None), (corpus_pipeline.run, None)]:
        assert job(spark, empty).count() == 0


def test_held_out_and_digests(spark, root):
    quality = {r.doc_id: r for r in jobs.document_quality(spark, root).collect()}
    assert {i: r.held_out for i, r in quality.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in quality}
    assert np.mean([r.predicted == (i % 5 != 0) for i, r in quality.items() if r.held_out and i < 240]) > 0.95
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, root).collect()}
    assert [i for i, r in found.items() if r.contaminated] == [242]
    assert found[242].items_sha256 == hashlib.sha256(b"7").hexdigest() and found[0].items_sha256 == hashlib.sha256(b"").hexdigest()
    copies = {r.doc_id: (r.component_id, r.kept) for r in jobs.near_duplicate_documents(spark, root).collect()}
    assert copies[240] == copies[241] == (2, False) and copies[2] == (2, True)


def test_pipeline_keeps_clean_documents(spark, root):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    clean = {i for i in range(240) if i % 5 > 1}
    assert len(clean & set(got)) > 0.95 * len(clean)
    assert not {240, 241, 242} & set(got) and len({i for i in got if i % 5 < 2 and i < 240}) < 5
    assert all(r.round_trip and r.as_original is not False for r in got.values())


def test_pipeline_needs_a_model_before_it_starts(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(KeyError):
        corpus_pipeline.run(spark, "/no/such/folder")


def test_models_do_not_depend_on_partitions(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    before, fitted = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            shuffled = documents.repartition(int(n), "text")
            fitted.append((quality_neighbours.train(shuffled, labels, "quality"), language_id.train(shuffled)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (first, spoken), (second, spoken_too) = fitted
    assert (first.vectors == second.vectors).all() and (spoken.weights == spoken_too.weights).all()


def test_samples_are_bounded(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 == 0).cast("int").alias("label"))
    rows = rows.unionByName(rows).unionByName(rows.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    counts = {r.label: (r["count"], r.ids) for r in balanced_sample(rows, "label", 120).groupBy("label").agg(
        F.count("*").alias("count"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert counts == {0: (120, 120), 1: (100, 100)}


def test_many_url_rules_take_few_probes(spark, tmp_path):
    rules = [("block", f"site{i}.org", "/" + "p" * (i % 300)) for i in range(20_000)] + [("allow", "org", "/"), ("block", "b.site5.org", "")]
    url_rules.write_index(rules, str(tmp_path / "rules"))
    index = url_rules.RuleIndex(str(tmp_path / "rules"))
    hosts = ["site299.org", "x.site3.org", "b.site5.org", "other.org", "site3.com", "", "org."]
    paths = ["/" + "p" * 400, "/ppq", "/x", "/", "/ppp", "", "/"]
    for host, path, row in zip(hosts, paths, index.longest(hosts, paths)):
        fits = [h + p for _, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (index.table["rule"][row].as_py() if row >= 0 else None) == max(fits, key=len, default=None)
    assert max(map(len, index.path_lengths)) == 1


def test_near_duplicate_stage_keeps_all_columns(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, root)
    assert kept.columns == documents.columns and {r._row_key for r in kept.collect()} == {"x"}
    unnamed = documents.withColumn("doc_id", F.lit(None).cast("long")).unionByName(documents)
    assert corpus_pipeline.drop_near_duplicates(spark, unnamed, root).filter("doc_id = 2").count() == 1
