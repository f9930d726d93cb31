"""Text jobs over the stored tables, and the pipeline stage by stage."""

import hashlib

import pytest

import corpus_pipeline
from lodgeflow.llm import queries
from lodgeflow.llm.common import stored
from lodgeflow.session import intermediates_removed
from tests.llm.test_line_dedup import expected

JOBS = [queries.document_languages, queries.contaminated_documents, queries.archived_pages, queries.packed_documents,
        queries.near_duplicate_documents, queries.document_token_counts, queries.document_toxicity,
        queries.documents_without_shared_lines, queries.document_quality]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_cover_every_row(spark, sf_small, job):
    result = job(spark, sf_small)
    table, key = ("pages", "page_id") if job is queries.archived_pages else ("documents", "doc_id")
    assert result.select(key).distinct().count() == queries.read_table(spark, sf_small, table).count()


def test_digests_of_kept_lines_match_brute_force(spark, sf_small):
    texts = dict(sorted(map(tuple, queries.read_table(spark, sf_small, "documents").select("doc_id", "text").collect())))
    kept = [hashlib.sha256(t.encode()).hexdigest() for t in expected(list(texts.values()), 5)]
    with intermediates_removed(spark):
        rows = queries.documents_without_shared_lines(spark, sf_small).collect()
    assert {r["doc_id"]: r["kept_sha256"] for r in rows} == dict(zip(texts, kept, strict=True))


def test_stages_keep_the_columns(spark, sf_small):
    docs = queries.read_table(spark, sf_small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0] and counts[3] < counts[2]
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.select("doc_id").distinct().count() == counts[-1]
