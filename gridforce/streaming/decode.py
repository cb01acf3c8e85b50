"""Decoding raw values as they arrive.

The values table is read as a stream of Parquet files; the file listing is
static and joined by broadcast. Copies of a row may arrive in any batch and in
any order. Each batch collapses its own and leaves out what the sink already
holds, so no state has to remember every row. The same look makes a batch that
is run again after a stop add only what is missing: nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridforce.session import tasks_for
from gridforce.sources.archive import DEFAULT_ARCHIVE_ROOT
from gridforce.sources.raw import RAW_VALUES_SCHEMA, collapse_repeats, decode_values, file_headers, frozen_headers


DECODED_SCHEMA = "short_name string, file_year int, time timestamp_ntz, latitude double, longitude double, value float"


def read_decoded(spark: SparkSession, sink: str) -> DataFrame:
    """The rows that a decode stream has written to ``sink``."""
    return spark.read.schema(DECODED_SCHEMA).parquet(sink)


def start_decode(spark: SparkSession, values_path: str, files: DataFrame, sink: str, checkpoint: str, *,
                 available_now: bool = True, archive_root: str = DEFAULT_ARCHIVE_ROOT,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the decode stream into a Parquet folder ``sink``."""
    headers = frozen_headers(file_headers(files, archive_root))

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = collapse_repeats(decode_values(batch, headers), tasks_for(batch))
        try:
            rows = rows.subtract(read_decoded(spark, sink))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
        rows.write.mode("append").parquet(sink)

    reader = spark.readStream.schema(RAW_VALUES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(values_path).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
