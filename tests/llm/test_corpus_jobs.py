"""All corpus jobs and the pipeline over stored tables, odd rows included."""

import zlib

import pytest

import corpus_pipeline
from freightlens.llm import queries

JOBS = [
    queries.license_notices,
    queries.document_quality,
    queries.repeated_lines_removed,
    queries.packed_sequences,
    queries.token_stream,
    queries.benchmark_leaks,
    queries.repeated_passages_removed,
    queries.near_duplicates,
    queries.document_languages,
    queries.repeated_bytes_removed,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_every_document_gets_a_result(spark, data_dir, job):
    documents = queries.table(spark, f"{data_dir}/odd", "documents")
    ids = {r.doc_id for r in documents.select("doc_id").collect()}
    got = job(spark, f"{data_dir}/odd").collect()
    found = {r.doc_id for r in got}
    if job in (queries.license_notices, queries.benchmark_leaks):
        assert found
        assert found < ids
    else:
        assert found == ids
        assert job is queries.packed_sequences or len(got) == documents.count()


def test_held_out_languages_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    true = {r.doc_id: r.lang for r in queries.table(spark, root, "documents").collect()}
    got = [r for r in queries.document_languages(spark, root).collect() if r.held_out]
    assert {r.doc_id for r in got} == {i for i in true if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == true[r.doc_id] for r in got) >= 0.97 * len(got)


def test_pipeline_stages_filter_and_keep_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = queries.table(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("left", "right"))
    rows = [(3, one), (3, one), (5, one), (None, one), (None, other), (None, other), (7, "something else altogether is written here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, one), (None, other), rows[-1]], key=str)


def test_leaking_texts_go_whatever_their_ids(spark, data_dir):
    item = queries.table(spark, f"{data_dir}/sf0.001", "benchmark").where("length(text) > 200").first().text
    clean = "nothing of any test is written in this text"
    rows = [(1, clean), (1, f"before {item} after"), (None, item), (None, clean), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, f"{data_dir}/sf0.001")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
