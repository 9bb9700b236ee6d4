"""Temporary tables and clones for running queries against a snapshot of the datasets."""

from datetime import datetime

from pyspark.sql import SparkSession

from crankline.session import new_scratch_path
from crankline.sources.datasets import Dataset
from crankline.sources.table import Table

# Default reference timestamp that queries use as the current time.
AS_OF = datetime(2024, 1, 31)


def create_temp_table(spark: SparkSession, dataset: Dataset) -> Table:
    """Return a table at a unique path under the shared checkpoint directory."""
    return dataset.table(spark, new_scratch_path(spark, dataset.name))


def shallow_clone(spark: SparkSession, data_dir: str, dataset: Dataset) -> Table:
    """Create a table initialized with the dataset's rows. The source files are not copied or modified."""
    return create_temp_table(spark, dataset).create(dataset.path_in(data_dir))


def deep_clone(spark: SparkSession, data_dir: str, dataset: Dataset) -> Table:
    """Create a `shallow_clone` and compact it so that it has its own data files."""
    table = shallow_clone(spark, data_dir, dataset)
    table.compact()
    return table
