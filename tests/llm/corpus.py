"""Synthetic test data and helpers for the corpus operators."""

import random
import re
from itertools import combinations

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases: null, empty or blank text, unusual whitespace, non-BMP characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "x\xa0y\u2028z\x1c\x85w",
    "İß 😀😀 \x00 é",
    "z" * 20_000,
]

# Column names that the operators use internally or that require quoting.
COLLIDING_COLUMNS = """id record size copies bucket node root listed owner dropped text_hash batch source_key planned_size blocks
vector chances tokens features label probability prediction payload content digest gram count a.b""".split()


def create_df(spark, rows, schema):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def create_documents_df(spark, texts, langs=None, sources=None, ids=None):
    num_docs = len(texts)
    rows = zip(
        ids or range(num_docs),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
    )
    return create_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def add_colliding_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows):
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMNS
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    num_words,
    syllables="th an er on st ing ea ou nd ly",
    stop_words="the of and to in",
):
    """Generate synthetic text with punctuation and line breaks. About a third of the words are stop words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        word = rng.choice(stop_words.split()) if rng.random() < 0.33 else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).strip()


def find_connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    roots = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if roots[left] != roots[right] and is_linked(left, right):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
