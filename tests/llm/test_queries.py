"""Tests for the built-in corpus queries and pipeline on sample data, edge cases and empty tables."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pytest
import tiktoken

import corpus_pipeline
from crankline.llm import queries, sql
from crankline.session import materialize_to_parquet
from tests.llm import corpus

SQL_BY_QUERY = {
    queries.rule_verdicts: sql.RULE_VERDICTS,
    queries.common_line_removal: sql.COMMON_LINE_REMOVAL,
    queries.archive_round_trip: sql.ARCHIVE_ROUND_TRIP,
}


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def encoding():
    vocabulary = queries.load_vocabulary()
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def join_query_with_table(spark, data_dir, query, table_name):
    return (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, table_name), "doc_id")
        .collect()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, sample, query):
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{sample}/{table_name}.parquet'"
        )
    actual_df = query(spark, sample)
    expected = connection.sql(SQL_BY_QUERY[query])
    assert actual_df.columns == expected.columns and sorted(
        actual_df.collect()
    ) == sorted(expected.fetchall())


def test_token_digests_match_tiktoken(spark, sample, encoding):
    for row in join_query_with_table(
        spark, sample, queries.token_round_trip, "documents"
    ):
        ids = encoding.encode_ordinary(row.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_predicts_language_of_held_out_documents(spark, sample):
    rows = join_query_with_table(spark, sample, queries.document_languages, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_quality_predictions_match_unseen_labels(spark, sample):
    rows = join_query_with_table(spark, sample, queries.quality_scores, "labels")
    for quality in (0, 1):
        is_correct = [row.kept == quality for row in rows if row.quality == quality]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_each_pipeline_stage_produces_expected_output(spark, encoding):
    boilerplate = "This notice is printed under six of the documents."
    bodies = [corpus.generate_text(seed, 100) for seed in range(40)]
    texts = [
        f"{body}\n{boilerplate}" if n < 6 else body for n, body in enumerate(bodies)
    ]
    texts += [
        bodies[9],
        bodies[10] + " and more",
        bodies[11],
        "spam " * 90,
        *corpus.EDGE_CASE_TEXTS,
    ]
    ids = [*range(42), 11, *range(43, len(texts))]
    sources = ["a" if n < 8 else None for n in ids]
    stage_dfs = [
        corpus.add_colliding_columns(
            corpus.create_documents_df(spark, texts, sources=sources, ids=ids)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_to_parquet(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, cleaned, deduped, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert sorted(row.doc_id for row in filtered) == sorted(ids[:43])
    assert [row.doc_id for row in cleaned if boilerplate in row.text] == [5]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in deduped) == list(range(40))
    copy_counts = Counter(row.doc_id for row in mixed)
    total_words = sum(len(row.text.split()) for row in mixed)
    assert {copy_counts[n] for n in range(8)} == {2} and {
        copy_counts[n] for n in range(8, 40)
    } == {1, 2}
    assert total_words == pytest.approx(
        1.5 * sum(len(row.text.split()) for row in deduped), abs=50
    )
    assert Counter(encoding.decode(row.token_ids) for row in tokenized) == Counter(
        row.text for row in mixed
    )
    assert all(row.round_trip_ok for row in tokenized)
    corpus.assert_colliding_columns_preserved(mixed)


def test_pipeline_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    corpus.create_documents_df(spark, [None, ""]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
