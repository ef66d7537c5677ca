"""Test the built-in queries and the pipeline against reference implementations on the supplied tables."""

import base64
import hashlib
import itertools
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from takeup.llm import queries
from takeup.sources.tables import read_table, table_path
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, table


def _rows(data_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def documents(tiny_data_dir):
    return _rows(tiny_data_dir, "documents", "doc_id", "text")


def _assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def _build_token_index(rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for _, text in rows
    ]
    checksums = [
        zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        for ids in encoded
    ]
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    return list(
        zip([doc_id for doc_id, _ in rows], offsets, map(len, encoded), checksums)
    )


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    rows = queries.quality_scores(spark, data_dir).collect()
    labels = dict(_rows(data_dir, "labels", "doc_id", "quality"))
    assert sorted(row[:2] for row in rows) == [
        (i, _assign_fold(i, 3) == 1) for (i,) in _rows(data_dir, "documents", "doc_id")
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    rows = queries.document_languages(spark, data_dir).collect()
    labels = _rows(data_dir, "documents", "doc_id", "lang")
    assert sorted(row[:2] for row in rows) == [
        (doc_id, _assign_fold(doc_id, 3) == 1) for doc_id, _ in labels
    ]
    is_correct = [
        row.lang_pred == lang
        for row, (_, lang) in zip(sorted(rows), labels)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_mixture_matches_domain_weights(spark, large_data_dir):
    tokens = dict(
        queries.source_mixture(spark, large_data_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    total = sum(
        len(text.split()) for (text,) in _rows(large_data_dir, "documents", "text")
    )
    assert tokens == pytest.approx(
        {"curated": 0.18 * total, "news": 0.12 * total, "other": 0.3 * total}, rel=0.04
    )


def test_token_index_matches_tokenizer_output(spark, tiny_data_dir, documents):
    assert sorted(
        queries.token_index(spark, tiny_data_dir).collect()
    ) == _build_token_index(documents)


def test_contamination_matches_brute_force(spark, data_dir):
    documents = _rows(data_dir, "documents", "doc_id", "text")
    items = _rows(data_dir, "benchmark", "item_id", "text")
    matches = brute_force.contamination([text for _, text in documents], items)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for (doc_id, _), (n_words, n_hit, item_ids) in zip(documents, matches)
    ]
    assert (
        sorted(
            row[:6]
            for row in queries.benchmark_contamination(spark, data_dir).collect()
        )
        == expected
    )
    assert any(row[-1] for row in expected)


def test_archives_contain_every_page(spark, tiny_data_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in _rows(tiny_data_dir, "pages", "page_id", "html")
    ]
    latest_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if latest_id_by_html[html] == page_id
            else ("revisit", latest_id_by_html[html])
        )
        for page_id, html in pages
    ]
    assert (
        sorted(
            row[:5] for row in queries.archived_pages(spark, tiny_data_dir).collect()
        )
        == expected
    )


def test_deduplicated_lines_match_brute_force(spark, tiny_data_dir, documents):
    expected = [
        (doc_id, n_lines, len(removed), ",".join(map(str, removed)), text)
        for doc_id, text, n_lines, removed in brute_force.deduplicated_lines(
            documents, 0.8
        )
    ]
    assert (
        sorted(queries.deduplicated_lines(spark, tiny_data_dir).collect()) == expected
    )


def test_near_duplicates_match_brute_force(spark, tiny_data_dir, documents):
    expected = brute_force.near_duplicates(documents, 0.85)
    assert sorted(queries.near_duplicates(spark, tiny_data_dir).collect()) == expected


def test_quality_rule_results_match_reference_counts_and_labels(spark, data_dir):
    rows = sorted(queries.quality_rule_results(spark, data_dir).collect())
    counts = [
        (i, *brute_force.quality_counts(text))
        for i, text in _rows(data_dir, "documents", "doc_id", "text")
    ]
    assert [row[:7] for row in rows] == [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    labels = dict(_rows(data_dir, "labels", "doc_id", "quality"))
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, tiny_data_dir, tmp_path
):
    docs = read_table(spark, tiny_data_dir, "documents")
    stage_rows = [sorted(docs.select("doc_id", "text").collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tiny_data_dir).write.parquet(str(tmp_path / name))
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(str(tmp_path / name))
        stage_rows.append(sorted(docs.select("doc_id", "text").collect()))
        assert docs.dtypes == input_dtypes and set(stage_rows[-1]) < set(stage_rows[-2])
    _, filtered, deduplicated, decontaminated, mixed = stage_rows

    passing_rows = (
        queries.quality_rule_results(spark, tiny_data_dir).filter("kept").collect()
    )
    assert [row.doc_id for row in filtered] == sorted(
        row.doc_id for row in passing_rows
    )
    assert deduplicated == [
        row
        for row, result in zip(filtered, brute_force.near_duplicates(filtered, 0.8))
        if result[-1]
    ]
    items = _rows(tiny_data_dir, "benchmark", "item_id", "text")
    matches = brute_force.contamination([row.text for row in deduplicated], items)
    assert decontaminated == [
        row for row, (_, n_hit, _) in zip(deduplicated, matches) if not n_hit
    ]
    assert max(Counter(mixed).values()) == queries.MIXTURE.max_epochs
    assert sorted(
        corpus_pipeline.run(spark, tiny_data_dir).collect()
    ) == _build_token_index(mixed)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    docs = table(
        spark,
        [(*row, None, None) for row in rows],
        f"{SCHEMA}, lang string, source string",
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    table(spark, [(None, None)], "item_id long, text string").write.parquet(
        table_path(str(tmp_path), "benchmark")
    )
    index = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert bool(index) == bool(rows) and {row.doc_id for row in index} <= {
        doc_id for doc_id, _ in rows
    }
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in itertools.pairwise(index)
    )
