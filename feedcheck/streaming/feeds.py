"""Streaming validation of raw feed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.operators.validation import check_lines, is_valid
from feedcheck.session import run_concurrently
from feedcheck.sources.store import Store, Transaction
from feedcheck.streaming.sinks import write_micro_batches
from feedcheck.tables import FEED_RECORDS, QUARANTINED_LINES


def validate_feed(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Append valid lines to `feed_records` and invalid lines, with their failures, to `quarantined_lines`.

    A stream cannot tell when a batch is complete, so only row-level checks are applied.
    """

    def process_micro_batch(txn: Transaction, checked_lines: DataFrame) -> None:
        checked_lines.persist()
        try:
            run_concurrently(
                store.spark,
                lambda: txn.append(FEED_RECORDS, checked_lines.filter(is_valid())),
                lambda: txn.append(
                    QUARANTINED_LINES, checked_lines.filter(~is_valid())
                ),
            )
        finally:
            checked_lines.unpersist()

    return write_micro_batches(
        check_lines(lines), store, FEED_RECORDS.name, process_micro_batch
    )
