"""Run streaming queries with checkpoint recovery."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_stream(
    writer: DataStreamWriter, output_dir: str, interval: str | None = None
) -> None:
    """Resume from the checkpoint under `output_dir`, process all available data and return.

    With an `interval` such as '1 minute', use a processing-time trigger and block until the query is stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        **trigger
    ).start().awaitTermination()
