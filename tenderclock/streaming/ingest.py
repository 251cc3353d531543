"""Ingest fetched payloads as they arrive, with Structured Streaming.

Payload files are read as a stream.  Each micro-batch is judged and typed with
the same functions as the batch load, and written to a folder named by its
batch id, replacing any earlier attempt of that batch.  The stream's checkpoint
records which files each batch read, so a restart re-runs the unfinished
batch over the same files and overwrites its output: nothing is lost and
nothing is written twice.

There is no watermark on purpose: a payload whose ``fetched_at`` is earlier
than payloads already seen is still ingested, since no state waits on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderclock.schemas import CORE_SCHEMAS
from tenderclock.sources import payloads as pl

STREAM_EVENT_COLUMNS = ("payload_id", "position", "id", "name", "event_ts", "event_day",
                        "lot_number", "status")


def payload_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of payload rows from the parquet files that ``source`` names or holds.

    ``source`` may be a folder, or a pattern such as ``<folder>/{name}.parquet`` that
    fits a table stored as one file as well as one stored as a folder.
    """
    reader = spark.readStream.schema(CORE_SCHEMAS["feed_payloads"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def write_batch(sink: str):
    """The ``foreachBatch`` writer: judged payloads, their typed events and the rejected ones.

    The batch is parsed once: events and rejections are read from the judged
    payloads that were written first.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = pl.judge(batch).drop("body")
        path = f"{sink}/judged/batch_id={batch_id}"
        judged.write.mode("overwrite").parquet(path)
        judged = batch.sparkSession.read.schema(judged.schema).parquet(path)
        events = pl.loaded_events_of(judged).select(*STREAM_EVENT_COLUMNS)
        events.write.mode("overwrite").parquet(f"{sink}/events/batch_id={batch_id}")
        rejected = pl.rejected_of(judged)
        rejected.write.mode("overwrite").parquet(f"{sink}/rejected/batch_id={batch_id}")
    return write


def start_ingest(stream: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once the files present are read."""
    writer = (stream.writeStream.foreachBatch(write_batch(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def ingested_events(spark: SparkSession, sink: str) -> DataFrame:
    """All events written so far by the ingest into ``sink``."""
    schema = ", ".join([
        "payload_id bigint", "position int", "id bigint", "name string", "event_ts timestamp",
        "event_day date", "lot_number int", "status string", "batch_id bigint"])
    return spark.read.schema(schema).parquet(f"{sink}/events").select(*STREAM_EVENT_COLUMNS)


def rejected_ingest(spark: SparkSession, sink: str) -> DataFrame:
    """All payloads the ingest rejected, with their ids."""
    return spark.read.parquet(f"{sink}/rejected").drop("batch_id")


def run_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Ingest every payload file under ``source`` now and return the event table."""
    query = start_ingest(payload_stream(spark, source, files_per_batch), sink, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ingested_events(spark, sink)

