"""Exactly-once handoff of alerts from the outbox to the mail sender."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crankline.operators.joins import broadcast_if_small, key_range_filter, anti_join
from crankline.schemas import INT, record
from crankline.session import materialize
from crankline.sources.files import qualify_path
from crankline.sources.table import Table, empty
from crankline.sources.versions import Batch


def sent_table(outbox: Table, path: str) -> Table:
    """Return the table of alerts a sender has consumed from `outbox`, each with the `round_no` that consumed it."""
    return Table(outbox.spark, path, record(outbox.schema, round_no=INT), outbox.key)


def take_new_alerts(
    outbox: Table, sent: Table, round_no: int | None = None
) -> DataFrame:
    """Append the alerts that are not yet in `sent`, and return them.

    The outbox is read incrementally from the last consumed version. That checkpoint is committed atomically
    with the alerts, so an interruption causes no loss or duplicates. A consumed alert stays unchanged even if
    the outbox later changes its recipient, retracts it or rewrites it.
    """
    checkpoint = Batch(qualify_path(outbox.spark, outbox.path), outbox.version())
    if sent.has_taken(checkpoint):
        return empty(sent.spark, sent.schema)
    changes_df = materialize(
        outbox.written_since((sent.last_batch_of(checkpoint.writer) or 0) + 1)
    )
    keys_df = changes_df.select(*sent.key)
    sent_df = sent.read(key_range_filter(keys_df, "msg_offset")).join(
        broadcast_if_small(keys_df), list(sent.key), "left_semi"
    )
    return sent.append(
        anti_join(changes_df, sent_df, *sent.key).withColumn("round_no", lit(round_no)),
        checkpoint,
    )
