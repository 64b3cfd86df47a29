"""Helpers for running streaming queries with a micro-batch handler."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns
from barloom.sources.files import try_create_file_atomically, find_paths, read_file
from barloom.sources.inputs import read_files, stream_table
from barloom.sources.outputs import Output

_POSITION_SENTINEL = -(2**63)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a streaming query.

    By default, a micro-batch starts every ``interval_seconds`` until the query is stopped. With ``once``, the query
    processes all available data and terminates. ``files_per_batch`` limits the size of a micro-batch.
    """

    once: bool = False
    interval_seconds: int = 30
    files_per_batch: int | None = 1000

    @property
    def trigger(self) -> dict[str, bool | str]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"availableNow": True}
            if self.once
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )


ON_DEMAND = Schedule(once=True)

BatchHandler = Callable[[DataFrame, int | str, Output], None]


def run_stream(
    stream_df: DataFrame,
    handle: BatchHandler,
    output: Output,
    schedule: Schedule,
    output_mode: str = "append",
) -> None:
    """Run a streaming query, passing each micro-batch, its number and the output location to ``handle``.

    After a failure, Spark replays the micro-batch with the same number, so the handler must be idempotent
    wherever it was interrupted.
    """

    def handle_batch(batch_df: DataFrame, batch_no: int) -> None:
        handle(
            batch_df, batch_no, Output(batch_df.sparkSession, output.folder, output.job)
        )

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", output.path(f"checkpoints/{output.job}"))
        .trigger(**schedule.trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_in_order(
    data_dir: str,
    name: str,
    place: str,
    handle: BatchHandler,
    output: Output,
    schedule: Schedule,
) -> None:
    """Stream an input table like ``run_stream``, with batches ordered by the numeric SQL expression ``place``.

    File modification times do not reflect that order, so the backlog is split by ``place`` range into slices of
    about ``files_per_batch`` files. A restart resumes from the first unfinished slice. Rows that arrive out of
    order are still processed, and are reported.
    """
    progress_dir = output.path(f"checkpoints/{output.job}/slices")

    def handle_backlog(positions_df: DataFrame, batch_no: int, output: Output) -> None:
        spark = output.spark
        high_water_mark = (
            int(read_file(spark, f"{progress_dir}/{batch_no - 1}"))
            if batch_no
            else _POSITION_SENTINEL
        )
        out_of_order_expr = (
            f"count_if(place > {_POSITION_SENTINEL}L AND place < {high_water_mark}L)"
        )
        # Safe to collect: one row per new file, and the stream already tracks that file list.
        file_stats = (
            positions_df.groupBy("file")
            .agg(
                *to_agg_columns(
                    low="min(place)", high="max(place)", early=out_of_order_expr
                )
            )
            .collect()
        )
        slice_starts = sorted(file.low for file in file_stats)[
            :: schedule.files_per_batch or len(file_stats) + 1
        ]
        for slice_no, (start, end) in enumerate(
            pairwise([*sorted(set(slice_starts)), 2**63])
        ):
            slice_id = f"{batch_no}.{slice_no}"
            if not find_paths(spark, progress_dir, slice_id):
                df = read_files(
                    spark,
                    data_dir,
                    name,
                    [f.file for f in file_stats if f.low < end and f.high >= start],
                )
                handle(
                    df.filter(
                        f"coalesce({place}, {_POSITION_SENTINEL}L) BETWEEN {start}L AND {end - 1}L"
                    ),
                    slice_id,
                    output,
                )
                if end < 2**63:
                    try_create_file_atomically(spark, f"{progress_dir}/{slice_id}", "")
        if out_of_order_count := sum(file.early for file in file_stats):
            output.report(
                batch=batch_no,
                rows_out_of_order=out_of_order_count,
                handled_up_to=high_water_mark,
            )
        try_create_file_atomically(
            spark,
            f"{progress_dir}/{batch_no}",
            str(max([high_water_mark, *(file.high for file in file_stats)])),
        )

    positions_stream = stream_table(output.spark, data_dir, name).selectExpr(
        "_metadata.file_path AS file",
        f"coalesce({place}, {_POSITION_SENTINEL}L) AS place",
    )
    run_stream(positions_stream, handle_backlog, output, schedule)


def repeat(step: Callable[[], None], schedule: Schedule) -> None:
    """Call ``step`` on the schedule, whether or not new files have arrived."""
    while True:
        next_run_time = time.monotonic() + schedule.interval_seconds
        step()
        if schedule.once:
            return
        time.sleep(max(next_run_time - time.monotonic(), 0))
