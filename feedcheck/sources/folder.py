"""Reader for plain directories that contain each table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from feedcheck.session import apply_defaults, tune_shuffle_partitions
from feedcheck.sources.store import Snapshot, Store
from feedcheck.tables import INPUT_TABLES, Table


class Folder:
    """Read-only access to pending input or to stored tables exported from another system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def check(self, table: Table) -> None:
        """Raise `SchemaError` if the table's files have extra or missing columns."""
        table.require_columns(self.spark.read.parquet(self.path(table)).columns)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema.

        Input tables are external, so their columns are validated first. Otherwise Spark would read a
        missing column as nulls, which would be reported as a data quality issue in the sources.
        """
        if table in INPUT_TABLES:
            self.check(table)
        return tune_shuffle_partitions(
            self.spark.read.schema(table.ddl).parquet(self.path(table))
        ).selectExpr(*table.columns)


def open_tables(spark: SparkSession, root: str) -> Snapshot | Folder:
    """Return the latest snapshot if `root` is a store, otherwise a `Folder`."""
    store = Store(spark, root)
    return store.snapshot() if store.exists() else Folder(spark, root)
