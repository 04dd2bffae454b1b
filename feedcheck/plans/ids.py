"""Allocate row ids without a database sequence: the store tracks the last id, and jobs reserve ranges after it."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import functions as F

from feedcheck.sources.store import Snapshot, Transaction
from feedcheck.tables import FEED_RECORDS, QUARANTINED_LINES, STORED_TABLES

LAST_IDS = "last_ids"


def get_max_stored_id(store: Snapshot, column: str) -> int:
    """Return the maximum value of an id column across all stored tables, with a floor of 0.

    Child tables are included so that a new row cannot reuse an id that orphaned rows still reference.
    """
    return _get_max_ids(store, [column])[column]


def cache_last_ids(txn: Transaction, columns: Sequence[str]) -> None:
    """Cache the last id of several columns in one pass, so that each table is scanned only once."""
    last_ids = txn.notes.setdefault(LAST_IDS, {})
    last_ids.update(
        _get_max_ids(txn, [column for column in columns if column not in last_ids])
    )


def get_last_id(txn: Transaction, column: str) -> int:
    """Return the last allocated id, scanning the tables only if it is not cached."""
    last_ids = txn.notes.setdefault(LAST_IDS, {})
    if column not in last_ids:
        last_ids[column] = get_max_stored_id(txn, column)
    return last_ids[column]


def reserve_ids(txn: Transaction, column: str, count: int) -> int:
    """Reserve the next `count` ids and return the id immediately before the reserved range."""
    last_id = get_last_id(txn, column)
    txn.notes[LAST_IDS][column] = last_id + count
    return last_id


def _get_max_ids(store: Snapshot, columns: Sequence[str]) -> dict[str, int]:
    columns_by_table = defaultdict(list)
    for column in columns:
        candidate_tables = (
            (FEED_RECORDS, QUARANTINED_LINES)
            if column == FEED_RECORDS.id_column
            else STORED_TABLES
        )
        for table in candidate_tables:
            if column in table.types and store.may_hold(table):
                columns_by_table[table].append(column)
    if not columns_by_table:
        return dict.fromkeys(columns, 0)
    scans = (
        store.read(table).select(*names) for table, names in columns_by_table.items()
    )
    ids = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )
    max_ids = (
        ids.agg(*(F.max(name).alias(name) for name in ids.columns)).first().asDict()
    )
    return {column: max(max_ids.get(column) or 0, 0) for column in columns}
