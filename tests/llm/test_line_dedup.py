import random
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from crankline.llm import line_dedup
from crankline.llm.line_index import LineIndex
from crankline.sources import files
from tests.llm import corpus

COPYRIGHT_NOTICE = "All rights are reserved by whoever wrote this"


def reference_line_dedup(rows, min_docs=5):
    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return Counter(result)


def count_results(rows):
    return Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)


def documents(spark, rows):
    return corpus.create_documents_df(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )


def test_dedup_lines_matches_reference_implementation(spark):
    rng = random.Random(1)
    lines = [
        COPYRIGHT_NOTICE,
        f"\t{COPYRIGHT_NOTICE.upper()} \r",
        f"\xa0{COPYRIGHT_NOTICE}",
        "É" * 40,
        "é" * 40,
        "éA" * 20,
        "éa" * 20,
    ]
    lines += ["😀" * 39, ""] + [f"{COPYRIGHT_NOTICE} {n}" for n in range(60)]
    rows = [
        (n - 20, "\n".join(rng.choices(lines, [4] * 9 + [1] * 60, k=rng.randrange(12))))
        for n in range(80)
    ]
    rows += [
        *enumerate(corpus.EDGE_CASE_TEXTS, 100),
        (None, COPYRIGHT_NOTICE),
        (None, f"own\n{COPYRIGHT_NOTICE}"),
        (3, f"other\n{COPYRIGHT_NOTICE}"),
    ]
    rows += [(200, "x" * 50)] * 5 + [(199, "x" * 50)]
    rows += [
        (-99, f"{COPYRIGHT_NOTICE}\nshort\n" * 30_000),
        (999, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}"),
    ]
    deduped_df = line_dedup.dedup_lines(
        corpus.add_colliding_columns(documents(spark, rows)), batches=5
    )
    deduped_rows = deduped_df.collect()
    assert count_results(deduped_rows) == reference_line_dedup(rows)
    corpus.assert_colliding_columns_preserved(deduped_rows)
    corpus.assert_no_python_udfs(deduped_df)


def test_index_grows_incrementally_and_compacts_sorted_runs(spark, tmp_path):
    rows = [
        (n, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE} {n % 5}")
        for n in (8, 9, 7, 1, 2, 3, 12, 4, 5, 6)
    ]
    levels = []
    for start in range(0, 10, 2):
        index = LineIndex(
            spark, str(tmp_path / "an index"), min_docs=2, fan_in=2, buckets=3
        )
        for _ in range(2):
            index.add(
                f"delivery {start}",
                line_dedup.hash_lines(documents(spark, rows[start : start + 2])),
            )
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]

    docs_df = documents(spark, rows)
    deduped_df = line_dedup.drop_common_lines(
        docs_df, line_dedup.hash_lines(docs_df), index
    )
    assert count_results(deduped_df.collect()) == reference_line_dedup(rows, min_docs=2)
    assert (
        index.read(index.runs[-1]).count() == 2
    ), "the notice was settled, so only the two other lines are stored"
    for file in (tmp_path / "an index" / index.runs[0].name).glob("*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    older_run_df, newer_run_df = map(index.read, index.runs)
    assert older_run_df.count() == 5 and "Exchange" not in corpus.get_executed_plan(
        older_run_df.join(newer_run_df.hint("merge"), "line_hash")
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_batch_retried_after_failed_commit_counts_once(spark, tmp_path, monkeypatch):
    lines_df = line_dedup.hash_lines(documents(spark, [(1, COPYRIGHT_NOTICE)]))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "publish_text", lambda *_: False)
        LineIndex(spark, str(tmp_path), min_docs=2).add("only", lines_df)
    index = LineIndex(spark, str(tmp_path), min_docs=2)
    index.add("only", lines_df)
    assert index.batches == ["only"] and index.common_lines().isEmpty()
    with pytest.raises(ValueError, match="as far as 2"):
        LineIndex(spark, str(tmp_path), min_docs=3)


def test_empty_input_returns_no_rows(spark):
    assert (
        line_dedup.dedup_lines(
            corpus.create_documents_df(spark, []), batches=2
        ).collect()
        == []
    )
