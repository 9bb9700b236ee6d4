"""Extract the main text of web pages using a decision tree over shallow text block features.

Following Kohlschütter et al. (2010), the features are the word count and link density of a block and its
neighbours. These cannot distinguish a two-word paragraph from an advert, so features from the enclosing
markup are included too. The tree is trained with MLlib on a small table of labelled pages, then applied as a
single expression over each page's array of blocks, so extraction requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from crankline.llm import columns
from crankline.llm.html_blocks import split_blocks
from crankline.llm.tasks import sanitize_utf8, with_small_arrow_batches
from crankline.session import materialize_to_parquet

# Prefix of every main content block in a labelled page.
MAIN_CONTENT_MARKER = "¶"

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_header",
    "content_rank",
    "outranked",
)

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "words": pa.int32(),
            "link_density": pa.float64(),
            "is_heading": pa.bool_(),
            "in_furniture": pa.bool_(),
            "in_header": pa.bool_(),
            "content_rank": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are True for main content and False otherwise."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled synthetic pages, labelled with `MAIN_CONTENT_MARKER`, into an `html` column."""
    pages_dir = resources.files(__package__) / "labelled_pages"
    pages = [
        path.read_text("utf-8")
        for path in sorted(pages_dir.iterdir(), key=lambda path: path.name)
    ]
    return spark.createDataFrame(pa.table({"html": pages}))


def train_tree(
    labelled_pages: DataFrame, max_depth: int = 10, html_col: str = "html"
) -> Split | bool:
    """Train a decision tree on a small table of pages whose main blocks start with `MAIN_CONTENT_MARKER`."""
    blocks_df = _with_blocks(
        labelled_pages.select(col(html_col).alias("html")).coalesce(1), "html", "blocks"
    )
    features_df = blocks_df.select(inline(_compute_block_features(col("blocks"))))
    training_df = features_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("text").startswith(MAIN_CONTENT_MARKER).cast("double").alias("label"),
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        impurity="entropy",
        seed=0,
    )
    return _parse_tree(
        iter(
            classifier.fit(
                materialize_to_parquet(training_df)
            ).toDebugString.splitlines()[1:]
        )
    )


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html_col: str = "html"
) -> DataFrame:
    """Add `main_blocks`, each page's main content blocks in order, and `text`, those blocks joined by spaces.

    Null HTML, empty HTML and pages without main content yield no blocks and empty text. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with the output names are replaced.
    """
    blocks_col = columns.unique_column_name(pages, "blocks")
    main_blocks = F.filter(
        _compute_block_features(col(blocks_col)),
        lambda block: _is_main_content(tree, block),
    )["text"]
    result = columns.let(
        main_blocks,
        lambda texts: struct(
            texts.alias("main_blocks"), array_join(texts, " ").alias("text")
        ),
    )
    return columns.with_struct_fields(
        _with_blocks(pages, html_col, blocks_col), result
    ).drop(blocks_col)


def _with_blocks(pages: DataFrame, html_col: str, output_col: str) -> DataFrame:
    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_blocks(batch: pa.Array) -> pa.Array:
        return pa.array(
            [split_blocks(page) for page in batch.to_pylist()], _BLOCKS_TYPE
        )

    return with_small_arrow_batches(pages).withColumn(
        output_col, parse_blocks(sanitize_utf8(html_col))
    )


def _compute_block_features(blocks: Column) -> Column:
    """Return each block's `text` and `FEATURES`. `outranked` means a prose block has a higher `content_rank`."""

    def build_features(block: Column, position: Column, max_rank: Column) -> Column:
        features = {name: block[name] for name in _BLOCKS_TYPE.value_type.names}
        for prefix, neighbour in (
            ("previous", get(blocks, position - 1)),
            ("next", get(blocks, position + 1)),
        ):
            features |= {
                f"{prefix}_{name}": coalesce(neighbour[name], lit(0))
                for name in ("words", "link_density")
            }
        features["outranked"] = block["content_rank"] < coalesce(max_rank, lit(0))
        return struct(
            block["text"].alias("text"),
            *[features[name].cast("double").alias(name) for name in FEATURES],
        )

    prose_blocks = F.filter(
        blocks,
        lambda block: ~block["in_furniture"]
        & ~block["in_header"]
        & (block["link_density"] < 0.5),
    )
    max_prose_rank = array_max(prose_blocks["content_rank"])
    return columns.let(
        max_prose_rank,
        lambda rank: transform(
            blocks, lambda block, position: build_features(block, position, rank)
        ),
    )


def _is_main_content(tree: Split | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    within_threshold = block[tree.feature] <= tree.threshold
    return when(within_threshold, _is_main_content(tree.at_most, block)).otherwise(
        _is_main_content(tree.above, block)
    )


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse a fitted tree's debug string, the only form in which PySpark exposes its nodes.

    A leaf is a single line. A split is an "If" line, a subtree, an "Else" line and another subtree.
    """
    line = next(lines).strip()
    if line.startswith("Predict"):
        return line.endswith("1.0")
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _parse_tree(lines)
    _ = next(lines)
    right = _parse_tree(lines)
    return Split(FEATURES[int(feature_index)], float(threshold), left, right)
