"""Replay of static tables through a streaming job in bounded micro-batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.session import temporary_settings
from feedcheck.sources.files import Location
from feedcheck.sources.folder import Folder, open_tables
from feedcheck.sources.scratch import create_scratch_dir
from feedcheck.tables import INPUT_TABLES, Table

NUM_MICRO_BATCHES = 3
MAX_MICRO_BATCH_BYTES = 16 << 30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_PARTITION_BYTES = 1 << 20
_MAX_PARTITION_BYTES = 128 << 20


class StreamReplayer:
    """Exposes the tables of a directory or store as streams and runs a job until it has processed every row."""

    def __init__(self, folder: Folder, increments: int = NUM_MICRO_BATCHES):
        self.folder = folder
        self.increments = increments
        self._input_bytes = 0

    def stream(self, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
        """Stream a table, or selected columns, in about `increments` micro-batches (more if they would be too large).

        A micro-batch reads whole files, so a table with too few files is first split into a scratch directory.
        Store tables are always rewritten this way, because their files also contain superseded or deleted rows.
        """
        spark = self.folder.spark
        path = self.folder.path(table)
        reader = (
            self.folder
            if table in INPUT_TABLES
            else open_tables(spark, self.folder.root)
        )
        df = reader.read(table).select(*(columns or table.columns))
        min_files = 2 * self.increments
        if not isinstance(reader, Folder) or len(df.inputFiles()) < min_files:
            path = f"{create_scratch_dir(spark, 'replay')}/{table.name}"
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / min_files)
            ).parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        size_bytes = Location(spark, path).size()
        self._input_bytes += size_bytes
        files_per_trigger = math.ceil(
            len(df.inputFiles())
            / max(self.increments, size_bytes / MAX_MICRO_BATCH_BYTES)
        )
        return (
            spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path)
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Run a streaming job until all available input is processed.

        The number of state partitions is fixed when a query first starts and is never adjusted later.
        Unless it is set explicitly on the session, it is derived here from the input size.
        """
        spark = self.folder.spark
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            self._input_bytes // _MIN_PARTITION_BYTES,
        )
        num_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None) or max(
            parallelism, self._input_bytes // _MAX_PARTITION_BYTES, 1
        )
        with temporary_settings(spark, {_SHUFFLE_PARTITIONS: num_partitions}):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
