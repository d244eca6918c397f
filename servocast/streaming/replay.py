"""Replay recorded data through a streaming job to simulate live ingestion."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame

from servocast.sources.topic import FolderStream
from servocast.storage.scratch import scratch_folder
from servocast.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay(batches: Sequence[DataFrame], job_factory: Callable[[str], Job]) -> Job:
    """Run a job over the input batches in order and return it so its tables can be read.

    ``job_factory`` receives the job's folder and is called once per batch. The job stops between
    batches and recovers solely from the state persisted in that folder.
    """
    spark = batches[0].sparkSession
    folder = scratch_folder(spark, "replay")
    source = FolderStream(spark, f"{folder}/source", batches[0].schema.toDDL())
    for batch_df in batches:
        source.deliver(batch_df)
        job = job_factory(f"{folder}/job")
        job.catch_up(source)
    return job
