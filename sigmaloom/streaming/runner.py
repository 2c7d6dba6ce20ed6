"""Helpers for configuring and starting micro-batch streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sigmaloom.sources.folder import Folder


@dataclass(frozen=True)
class RunConfig:
    """Trigger and starting offset settings for a streaming job.

    Attributes:
        once: Process the currently available data and stop, instead of running continuously.
        interval: Trigger interval for a continuous run.
        from_latest: Skip existing source data on the first start. Has no effect on restarts.
    """

    once: bool = False
    interval: str = "500 milliseconds"
    from_latest: bool = False


CONTINUOUS = RunConfig()
ONCE = RunConfig(once=True)


@dataclass(frozen=True)
class ChainedQueries:
    """Two streaming queries, where the second consumes the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    def wait(self) -> None:
        """Block until the first query terminates and the second catches up. If either fails, stop both and raise."""
        try:
            while self.second.isActive and not self.first.awaitTermination(1):
                pass
            self.second.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    progress_dir: str,
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID. The last batch is replayed after a failure."""
    return start(
        stream,
        lambda writer: writer.foreachBatch(batch_handler),
        progress_dir,
        run,
        output_mode,
    )


def start(
    stream: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    progress_dir: str,
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start writing `stream` to the sink set up by `configure_sink`, checkpointing under `progress_dir`."""
    progress_folder = Folder(stream.sparkSession, progress_dir)
    started_marker = progress_folder / "started"

    def create_writer() -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", (progress_folder / "checkpoint").path
        )
        return writer.outputMode(output_mode)

    if run.from_latest and output_mode != "append":
        raise ValueError(
            "A job that aggregates over the whole stream cannot skip its history"
        )
    if run.from_latest and not started_marker.exists():
        # A no-op sink advances the source offsets without reading any data.
        create_writer().foreachBatch(lambda batch, batch_id: None).trigger(
            availableNow=True
        ).start().awaitTermination()
    started_marker.create()
    trigger = {"availableNow": True} if run.once else {"processingTime": run.interval}
    return configure_sink(create_writer()).trigger(**trigger).start()
