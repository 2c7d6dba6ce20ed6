"""Two strategies for streaming a directory of CSV logs. Both emit each micro-batch as a DataFrame of lines."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigmaloom.session import cached
from sigmaloom.sources.csv_logs import (
    lines_from_files,
    lines_from_text,
    stream_csv_text,
    warn_of_hidden_logs,
)
from sigmaloom.sources.growing_logs import read_ranges, find_unread_ranges
from sigmaloom.sources.tables import SnapshotStore
from sigmaloom.streaming.runner import RunConfig, start_foreach_batch

# Called with a DataFrame of lines, which is safe to read multiple times, and the batch ID.
LineSink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FinishedLogFeed:
    """Reads each log file once, so loggers must move only complete files into the directory."""

    files_per_batch: int | None = None

    def start(
        self,
        spark: SparkSession,
        csv_dir: str,
        sink: LineSink,
        progress_dir: str,
        run: RunConfig,
    ) -> StreamingQuery:
        def process_batch(text: DataFrame, batch_id: int) -> None:
            with cached(text), cached(lines_from_text(text)) as lines:
                sink(lines, batch_id)

        return start_foreach_batch(
            stream_csv_text(spark, csv_dir, self.files_per_batch),
            process_batch,
            progress_dir,
            run,
        )


@dataclass(frozen=True)
class GrowingLogFeed:
    """Tails log files that are appended to in place. Each batch reads the lines completed since the previous batch.

    A final line without a trailing newline is read only once the log is known to be closed: either a `<log>.closed`
    marker exists next to it, or this is a final run with `all_closed`. A replaced log is read from the beginning.
    """

    all_closed: bool = False

    def start(
        self,
        spark: SparkSession,
        csv_dir: str,
        sink: LineSink,
        progress_dir: str,
        run: RunConfig,
    ) -> StreamingQuery:
        warn_of_hidden_logs(spark, csv_dir)
        range_store = SnapshotStore(spark, f"{progress_dir}/ranges")

        def poll_logs(_tick: DataFrame, batch_id: int) -> None:
            # Save the ranges before reading them, so a replay reads the same lines even if the logs have grown.
            if not range_store.has(batch_id):
                ranges = find_unread_ranges(
                    spark, csv_dir, range_store.before(batch_id), self.all_closed
                )
                skip_history = run.from_latest and batch_id == 0
                range_store.save(
                    batch_id,
                    (
                        ranges.withColumn("start", ranges["end"])
                        if skip_history
                        else ranges
                    ),
                )
            unread_ranges = range_store.read(batch_id).where("start < end")
            if not unread_ranges.isEmpty():
                with cached(lines_from_files(read_ranges(unread_ranges))) as lines:
                    sink(lines, batch_id)

        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        return start_foreach_batch(
            ticks, poll_logs, progress_dir, replace(run, from_latest=False)
        )


LogFeed = FinishedLogFeed | GrowingLogFeed
FINISHED_LOG_FEED = FinishedLogFeed()
