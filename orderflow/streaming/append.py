"""Tables that one stream appends to and others follow.

Spark's file sink lists the files of every finished micro-batch in a log beside the
table (``_spark_metadata``), and readers, streams as well as queries, see only files that
the log names.  A micro-batch that was interrupted half-way and runs again therefore
reaches every reader once.  A table has one writer and one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderflow.session import limit_listing_tasks, use_utc
from orderflow.sinks.tables import COMPRESSION
from orderflow.sources.tables import EVERY_FILE


def start(writer: DataStreamWriter, checkpoint: str, continuous: str | None = None) -> StreamingQuery:
    """Start a stream: every ``continuous`` (such as ``"1 minute"``), or once over all there is."""
    trigger = {"processingTime": continuous} if continuous else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run(writer: DataStreamWriter, checkpoint: str, continuous: str | None = None) -> StreamingQuery:
    """As ``start``, and wait for the end unless the stream is continuous."""
    query = start(writer, checkpoint, continuous)
    if not continuous:
        query.awaitTermination()
    return query


def to_table(rows: DataFrame, table: str) -> DataStreamWriter:
    """A writer that appends the stream's rows to the table in folder ``table``."""
    return rows.writeStream.format("parquet").outputMode("append").options(path=table, compression=COMPRESSION)


def follow(spark: SparkSession, table: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a table as a stream, each once."""
    use_utc(spark)
    limit_listing_tasks(spark)
    reader = spark.readStream.schema(schema).options(**EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)


def read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows that finished micro-batches have appended."""
    use_utc(spark)
    return spark.read.schema(schema).options(recursiveFileLookup="true").parquet(table)
