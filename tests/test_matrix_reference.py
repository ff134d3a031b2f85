"""Count-matrix, vocabulary and topic queries agree with their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from mailgrove.plans import matrix, topic_jobs
from mailgrove.plans import matrix_reference as R
from tests.compare import same_rows
from tests.conftest import run_duckdb

CASES = {
    "vector_text_scan": (matrix.vector_text_scan, R.VECTOR_TEXT_SCAN_SQL),
    "vector_file_validation": (matrix.vector_file_validation, R.VECTOR_FILE_VALIDATION_SQL),
    "vocabulary_scan": (matrix.vocabulary_scan, R.VOCABULARY_SCAN_SQL),
    "row_index": (matrix.row_index, R.ROW_INDEX_SQL),
    "topic_top_terms": (matrix.topic_top_terms, R.TOPIC_TOP_TERMS_SQL),
    "topic_labels": (matrix.topic_labels, R.TOPIC_LABELS_SQL),
    "topic_report": (topic_jobs.topic_report, R.TOPIC_REPORT_SQL),
    "doc_topic_scores": (matrix.doc_topic_scores, R.DOC_TOPIC_SCORES_SQL),
    "doc_dominant_topic": (matrix.doc_dominant_topic, R.DOC_DOMINANT_TOPIC_SQL),
    "doc_dominant_topic_last_rise": (matrix.doc_dominant_topic_last_rise, R.DOC_DOMINANT_TOPIC_LAST_RISE_SQL),
    "doc_topic_labels": (matrix.doc_topic_labels, R.DOC_TOPIC_LABELS_SQL),
    "doc_topic_export": (topic_jobs.doc_topic_export, R.DOC_TOPIC_EXPORT_SQL),
    "topic_document_counts": (matrix.topic_document_counts, R.TOPIC_DOCUMENT_COUNTS_SQL),
    "topic_model_save": (topic_jobs.topic_model_save, R.TOPIC_MODEL_SAVE_SQL),
    "topic_model_load": (topic_jobs.topic_model_load, R.TOPIC_MODEL_LOAD_SQL),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    fn, sql = CASES[name]
    ok, detail = same_rows(fn(spark, data_dir).collect(), run_duckdb(data_dir, sql))
    assert ok, f"{name} on {dataset}: {detail}"
