"""Rate limiting: keep a row only if a minimum interval has elapsed since the last kept row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, zeroifnull

from crankline import schemas
from crankline.functions import clock
from crankline.operators.ordered import Sequence


def throttle(
    df: DataFrame, spec: Sequence, time_col: str, min_interval: int
) -> DataFrame:
    """Keep each key's first row, then each row at least `min_interval` microseconds after the last kept row.

    Timestamps may be out of order. `skipped_before` and `skipped_after` count the rows dropped between a
    kept row and the previous and next kept rows. To resume from an earlier run, pass in each key's last
    kept row, including its `skipped_after`, ahead of the new rows.

    Each decision depends on the previous one, so a key is processed sequentially. That pass uses constant
    memory and reads only the rows that set a new maximum timestamp in their block, which are found in parallel.
    """
    keys = list(spec.keys)
    data_cols = [name for name in df.columns if not name.startswith("skipped_")]
    row_weight = 1 + (
        zeroifnull("skipped_after") if "skipped_after" in df.columns else lit(0)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*spec.order)
    preceding_frame = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        df.withColumns(
            {"_block": spec.blocks[0], "_at": clock.to_micros(col(time_col))}
        )
        .withColumns(
            {
                "_latest": F.max("_at").over(preceding_frame),
                "_rows_before": zeroifnull(F.sum(row_weight).over(preceding_frame)),
                "_block_rows": F.sum(row_weight).over(full_frame),
            }
        )
        .filter(col("_latest").isNull() | (col("_at") > col("_latest")))
        .withColumn(
            "_rows",
            coalesce(lead("_rows_before").over(block_window), "_block_rows")
            - col("_rows_before"),
        )
        .select(*data_cols, "_at", "_rows")
    )

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer the last kept row, since the next batch may still increase its `skipped_after`.
        pending, skipped_before, skipped_after, current_key, next_allowed_at = (
            [],
            [],
            [],
            None,
            None,
        )

        def build_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
            for name, counts in (
                ("skipped_before", skipped_before),
                ("skipped_after", skipped_after),
            ):
                table = table.append_column(
                    name, pa.array(counts[: len(table)], pa.int64())
                )
            return table.combine_chunks().to_batches()

        for batch in filter(len, batches):
            kept_indices = []
            columns = batch.select(["_at", "_rows", *keys]).to_pydict().values()
            for index, (timestamp, row_count, *key) in enumerate(zip(*columns)):
                if key == current_key and timestamp < next_allowed_at:
                    skipped_after[-1] += row_count
                else:
                    kept_indices.append(index)
                    skipped_before.append(
                        skipped_after[-1] if key == current_key else 0
                    )
                    skipped_after.append(row_count - 1)
                    current_key = key
                    next_allowed_at = timestamp + min_interval
            output = pa.concat_tables(
                [
                    *pending,
                    pa.table(
                        batch.select(data_cols).take(pa.array(kept_indices, pa.int64()))
                    ),
                ]
            )
            yield from build_output_batches(output[:-1])
            pending, skipped_before, skipped_after = (
                [output[-1:]],
                skipped_before[-1:],
                skipped_after[-1:],
            )
        for last_row in pending:
            yield from build_output_batches(last_row)

    count_fields = {"skipped_before": schemas.BIGINT, "skipped_after": schemas.BIGINT}
    schema = schemas.record(df.select(*data_cols).schema, **count_fields)
    return (
        candidates.repartition(*keys)
        .sortWithinPartitions(*keys, *spec.order)
        .mapInArrow(throttle_partition, schema)
    )
