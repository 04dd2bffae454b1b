"""Readers for raw feed files with one JSON record per line. Both return the `feed_lines` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, split

from feedcheck.tables import FEED_LINES


def read_batch_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read feed files partitioned as `<root>/source_id=<id>/batch_date=<date>/`.

    Generated line IDs are unique only within a single read.
    """
    reader = spark.read.schema("value string, source_id bigint, batch_date date")
    lines_df = reader.text(root, lineSep="\n").withColumnRenamed("value", "line_text")
    return FEED_LINES.project(
        lines_df.withColumn("line_id", monotonically_increasing_id())
    )


def read_collected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read multi-batch files with tab-separated line ID, source ID, batch date and line text.

    A collector that writes this layout avoids creating one small file per source per day.
    """
    fields = split("value", "\t", len(FEED_LINES.columns))
    columns = (
        fields[index].alias(name) for index, name in enumerate(FEED_LINES.columns)
    )
    return FEED_LINES.project(spark.read.text(root, lineSep="\n").select(*columns))
