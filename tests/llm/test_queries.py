"""Test the built-in queries and the pipeline on sample, empty and synthetic tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfpulse.llm import queries
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.llm.test_quality import reference_quality_signals
from tests.llm.test_repeated_passages import repeated_spans
from tests.llm.test_repeated_words import reference_repeated_spans
from tests.llm.test_simhash import reference_simhash
from tests.support import rows

QUERIES = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.document_token_counts,
    queries.shard_manifest,
    queries.quality_verdicts,
    queries.training_batches,
    queries.benchmark_leaks,
    queries.repeated_passage_removal,
    queries.language_predictions,
]


def run_all_queries(spark, tables_dir: str) -> dict:
    """Collect each query's rows. Queries run concurrently, as one alone leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), tables_dir).collect(), QUERIES
        )
        return dict(zip(QUERIES, results))


@pytest.fixture(scope="module")
def sample(data_dir) -> dict[int, dict]:
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    return {doc["doc_id"]: doc for doc in docs}


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    return run_all_queries(spark, str(data_dir / "sf0.001"))


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert not any(run_all_queries(spark, write_corpus(tmp_path, [], [])).values())


def test_every_query_covers_every_document(results, sample):
    for query in QUERIES[1:]:
        assert {row.doc_id for row in results[query]} == sample.keys()


def test_predicts_language_of_held_out_documents(results, sample):
    predictions = results[queries.language_predictions]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_language_model_trains_on_all_except_held_out_documents(results):
    scored_rows = results[queries.language_model_scores]
    train_rows = [row for row in scored_rows if zlib.crc32(b"%d" % row.doc_id) % 10]
    assert [row for row in scored_rows if not row.held_out] == train_rows
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(
        row.n_known == row.n_tokens and row.base_score < row.score < 0
        for row in train_rows
    )


def test_digests_and_counts_match_python_reference(results, sample):
    byte_spans = repeated_spans([doc["text"] for doc in sample.values()], 400)
    byte_and_word_spans = reference_repeated_spans(
        [doc["text"] for doc in sample.values()], 400, 51
    )
    for row in results[queries.repeated_passage_removal]:
        text = sample[row.doc_id]["text"]
        kept_bytes = bytearray(text.encode())
        size = len(text.encode())
        for start, end in reversed(byte_spans[text]):
            del kept_bytes[start:end]
        removal_stats = (
            size,
            size - len(kept_bytes),
            len(byte_spans[text]),
            sha256(kept_bytes).hexdigest(),
        )
        num_repeated = sum(end - start for start, end in byte_and_word_spans[text])
        assert row[1:] == (*removal_stats, num_repeated, num_repeated > 0)
    for row in results[queries.near_duplicate_groups]:
        assert (
            row.fingerprint == f"{reference_simhash(sample[row.doc_id]['text']):016x}"
        )
    for row in results[queries.quality_verdicts]:
        assert row[1:7] == reference_quality_signals(sample[row.doc_id]["text"])
        assert not (row.kept and row.base_failed)
    for row in results[queries.shard_manifest]:
        encoded = sample[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 1, zlib.crc32(encoded))


def test_flags_exactly_the_documents_containing_benchmark_items(
    results, sample, data_dir
):
    items = pq.read_table(data_dir / "sf0.001" / "benchmark.parquet")[
        "text"
    ].to_pylist()
    expected_ids = {
        doc_id
        for doc_id, doc in sample.items()
        if any(item in doc["text"] for item in items)
    }
    assert expected_ids == {
        row.doc_id for row in results[queries.benchmark_leaks] if row.contaminated
    }


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(100, 30)
    passage = generate_text(101, 90)
    clean_texts = [generate_text(n, 200) for n in range(6)]
    texts = [
        clean_texts[0],
        clean_texts[0].replace(" ", "\n"),
        f"{clean_texts[1]}<{passage}",
        f"{clean_texts[2]}>{passage}",
        f"{clean_texts[3]} {benchmark_item}",
        "1 2 3",
        clean_texts[4],
    ]
    corpus = [
        (doc_id, text, "xx") for doc_id, text in enumerate(texts)
    ] + edge_case_rows()
    tables_dir = write_corpus(tmp_path, corpus, [(1, benchmark_item)])
    docs, stage_outputs = documents(spark, corpus), []
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        stage(spark, docs, tables_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
        assert name == "packing" or docs.columns == input_columns

    ids = [
        sorted({row.doc_id for row in output} & set(range(7)))
        for output in stage_outputs
    ]
    assert ids == [
        [0, 1, 2, 3, 4, 6],
        [0, 2, 3, 4, 6],
        [0, 2, 3, 4, 6],
        [0, 2, 3, 6],
        [0, 2, 3, 6],
    ]
    assert_extra_columns_preserved(stage_outputs[3])
    final_docs = {row.doc_id: (row.text, row.n_chars) for row in stage_outputs[3]}
    assert (
        final_docs[2] == (f"{clean_texts[1]}<", len(clean_texts[1]) + 1)
        and final_docs[6][0] == clean_texts[4]
    )
    assert (
        {row.doc_id for row in stage_outputs[4]} == final_docs.keys() >= {None, -5, -8}
    )


def test_language_stage_keeps_all_documents_in_unlabelled_corpus(spark):
    docs = documents(spark, [(1, "words"), (2, None)])
    assert rows(corpus_pipeline.identify_languages(spark, docs, ""), "doc_id") == [
        (1,),
        (2,),
    ]
