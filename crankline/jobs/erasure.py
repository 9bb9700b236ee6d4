"""Process erasure requests by deleting the riders' rows and redacting their records in the logs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from crankline.functions import envelope, rider
from crankline.operators.barrier import with_optimizer_barrier
from crankline.operators.joins import broadcast_if_small
from crankline.plans import lookups
from crankline.schemas import BIGINT, record
from crankline.session import run_concurrently, materialize
from crankline.sources.datasets import Dataset
from crankline.sources.table import Table

COUNT_COLUMNS = ("rider_rows", "ride_rows", "staged_rows", "message_rows")
RECEIPTS = Dataset(
    "receipts",
    record(user_id=BIGINT, **dict.fromkeys(COUNT_COLUMNS, BIGINT)),
    key=("user_id",),
)


def erase_riders(
    requests_df: DataFrame,
    riders: Table,
    rides: Table,
    staged: Table,
    messages: Table,
    receipts: Table,
) -> DataFrame:
    """Erase every user with an erasure request, and return their `RECEIPTS`.

    Receipts are committed before any table changes and never overwritten, so rerunning after an interruption
    finishes the work and preserves the original counts. Tables with no matching rows are skipped. The others
    are rewritten, and the data is physically deleted when their superseded directories expire.
    """
    if missing_paths := [
        table.path for table in (riders, rides, staged, messages) if not table.exists()
    ]:
        raise FileNotFoundError(
            f"Nothing was erased, since there is no table at {', '.join(missing_paths)}."
        )
    user_ids_df = (
        requests_df.filter(lookups.matches_endpoint(lookups.ERASE_RIDER))
        .select("user_id")
        .dropna()
        .distinct()
    )
    users = broadcast_if_small(materialize(user_ids_df))
    tables = dict(zip(COUNT_COLUMNS, (riders, rides, staged, messages)))
    row_counts_df = materialize(
        _count_rows_by_user(
            users, {name: table.read() for name, table in tables.items()}
        )
    )
    receipts.insert_absent(row_counts_df, "user_id")

    totals = row_counts_df.agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    ).first()
    if rewrites := [
        partial(table.rewrite, partial(_apply_erasure, users))
        for name, table in tables.items()
        if totals[name]
    ]:
        run_concurrently(requests_df.sparkSession, *rewrites)
    return receipts.read().join(users, "user_id", "left_semi")


def _count_rows_by_user(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        _with_user_id(df).select("user_id", lit(name).alias("counts_as"))
        for name, df in tables.items()
    ]
    matched_df = reduce(DataFrame.union, tagged_dfs).join(users, "user_id", "left_semi")
    count_exprs = [
        count_if(col("counts_as") == name).alias(name) for name in COUNT_COLUMNS
    ]
    return (
        matched_df.unionByName(users, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*count_exprs)
    )


def _with_user_id(rows: DataFrame) -> DataFrame:
    """Ensure rows from any of the four tables have a `user_id`, parsing it from the rider record for log lines."""
    if "payload" in rows.columns:
        rows = with_optimizer_barrier(
            rows.withColumn("log", envelope.parse_envelope(col("payload"))["log"]),
            *rows.columns,
        )
    return (
        with_optimizer_barrier(rows.select("*", rider.user_id()), *rows.columns)
        if "log" in rows.columns
        else rows
    )


def _apply_erasure(users: DataFrame, rows: DataFrame) -> DataFrame:
    if "user_id" in rows.columns:
        return rows.join(users, "user_id", "left_anti")

    def redact_matching_rows(col_name: str, redacted: Column) -> DataFrame:
        flagged_df = _with_user_id(rows).join(
            users.withColumn("is_theirs", lit(True)), "user_id", "left"
        )
        return flagged_df.withColumn(
            col_name, when(col("is_theirs"), redacted).otherwise(col(col_name))
        )

    if "payload" in rows.columns:
        return redact_matching_rows(
            "payload", envelope.replace_log_line(col("payload"), rider.redact_record())
        )
    return redact_matching_rows("log", rider.redact_record())
