"""The corpus jobs and the pipeline's stages over small tables with odd rows, all made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import jobs
from tests.llm.test_operators import empty, sentence

ENGLISH = "the cat sat on the mat and then it went to the old house by the river with all of its friends".split()
GERMAN = "der hund lief durch den garten und dann ging er zu dem alten haus an der brücke mit allen seinen freunden".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(8)
    folder = tmp_path_factory.mktemp("corpus")
    made = lambda words, n: " ".join(rng.choice(words, n))
    notice = "This notice stands below every text of this site."
    documents = [(i, made(ENGLISH if i % 2 else GERMAN, 60) + "\n" + notice, "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    copied, passage = made(ENGLISH, 80), made(GERMAN, 30)
    documents += [(100 + i, copied, None, "s1") for i in range(5)] + [(110, f"{made(GERMAN, 20)} {passage} {made(GERMAN, 20)}", "de", None)]
    documents += [(200, None, None, None), (201, "", "en", "s1"), (202, "123 456", None, "s1"), (203, made(ENGLISH, 20_000), "en", "s2")]
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in documents]
    vectors = [(i, v.tolist(), i % 3) for i, v in enumerate(rng.normal(size=(120, 8)))] + [(200, None, 1), (201, [1.0, None], None)]
    frames = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, passage), (2, None), (3, "")], "item_id long, text string"),
        "pages": ([(1, "u", "<body><p>One, two.</p></body>"), (2, None, None)], "page_id long, url string, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
    }
    for name, (data, schema) in frames.items():
        spark.createDataFrame(data, schema).coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


JOBS = {
    jobs.shard_documents: "doc_id bigint,size bigint,text_crc32 bigint,law string,shard int,slot bigint,grown_shard int",
    jobs.document_token_files: "doc_id bigint,start bigint,n_tokens bigint,ids_crc32 bigint",
    jobs.document_languages: "doc_id bigint,held_out boolean,lang_pred string,score double",
    jobs.documents_without_recurring_lines: "doc_id bigint,text string,dropped_lines int",
    jobs.page_main_texts: "page_id bigint,url string,text string,n_chars bigint",
    jobs.benchmark_leaks: "doc_id bigint,item_id bigint,match_start bigint,match_end bigint,edits bigint",
    jobs.document_classes: "doc_id bigint,class_id bigint",
    jobs.document_word_tokens: "doc_id bigint,n_tokens bigint,ids_sha256 string,decoded_sha256 string",
    jobs.nearest_vectors: "query_id bigint,rank int,vec_id bigint,score bigint",
    jobs.similar_vectors: "query_id bigint,rank int,vec_id bigint,score double",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_whole_results(spark, tables, job):
    found = job(spark, tables)
    assert ",".join(f"{name} {kind}" for name, kind in found.dtypes) == JOBS[job]
    rows = found.collect()
    if found.columns[0] == "doc_id" and job is not jobs.benchmark_leaks:
        texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
        assert sorted(r["doc_id"] for r in rows) == sorted(texts)
        if job is jobs.shard_documents:
            assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in rows if texts[r["doc_id"]] is not None)
        if job is jobs.document_languages:
            assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {200, 201, 202}
            assert all(r["lang_pred"] == ("en" if r["doc_id"] % 2 else "de") for r in rows if r["doc_id"] < 60)
        if job is jobs.document_classes:
            assert {r["class_id"] for r in rows if 100 <= r["doc_id"] < 105} == {100}
    elif job is jobs.benchmark_leaks:
        assert [(r["doc_id"], r["item_id"], r["edits"]) for r in rows] == [(110, 1, 0)]
    elif job is jobs.page_main_texts:
        assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in rows) == [(1, "One, two.", 9), (2, "", 0)]
    else:
        modulus, k = (50, 5) if job is jobs.nearest_vectors else (20, 20)
        assert sorted((r["query_id"], r["rank"]) for r in rows) == [(q, i + 1) for q in range(0, 120, modulus) for i in range(k)]


def test_pipeline_stages(spark, tables):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    repeated = documents.union(documents.where("doc_id in (5, 102, 200)"))
    ids = lambda frame: sorted(r["doc_id"] for r in frame.select("doc_id").collect())

    spoken = corpus_pipeline.known_language(spark, repeated, tables)
    assert spoken.columns == documents.columns and ids(spoken) == [i for i in ids(repeated) if i not in (200, 201, 202)]
    assert spoken.where("lang is null").count() == 0
    unlabelled = repeated.withColumn("lang", F.lit(None).cast("string"))
    assert ids(corpus_pipeline.known_language(spark, unlabelled, tables)) == ids(spoken)

    lines = corpus_pipeline.own_lines(spark, repeated, tables)
    assert lines.columns == documents.columns and ids(lines) == ids(repeated)
    assert lines.where("text like '%This notice stands%'").count() == 0
    assert lines.where("length(text) != n_chars").count() == 0

    single = corpus_pipeline.one_of_each(spark, repeated, tables)
    assert single.columns == documents.columns
    assert ids(single.where("text is not null")) == [i for i in sorted(set(ids(repeated))) if i not in (101, 102, 103, 104, 200)]

    clean = corpus_pipeline.without_benchmark(spark, repeated, tables)
    assert clean.columns == documents.columns and ids(clean) == [i for i in ids(repeated) if i != 110]

    tokens = corpus_pipeline.token_ids(spark, repeated, tables)
    assert ids(tokens) == ids(repeated) and tokens.where("n_tokens * 4 != octet_length(ids)").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty(documents), tables).count() == 0


def test_pipeline_runs_from_end_to_end(spark, tables):
    found = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(found) == {*range(60), 100, 203} and min(found.values()) > 0
