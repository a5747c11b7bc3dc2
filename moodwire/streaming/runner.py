"""Micro-batch stream runner with checkpointing and graceful shutdown."""

import logging
import threading
import time
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

DEFAULT_TRIGGER = timedelta(seconds=5)
DRAIN = None
"""Trigger value for ``availableNow``: process all currently available data, then stop."""

_POLL_SECONDS = 0.05
_PLANNING_SECONDS = 10


class StreamJob:
    """A running streaming query that calls ``handler(batch_df, batch)`` for each micro-batch.

    ``batch`` is a name that is stable across replays and unique across checkpoints. Handler errors
    are logged and fail the job. Setting ``stop_request`` stops the job after the in-flight batch.
    If the job drains its source instead, ``wait`` calls ``on_drained``.
    """

    def __init__(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        checkpoint: str,
        trigger: timedelta | None = DEFAULT_TRIGGER,
        stop_request: threading.Event | None = None,
        on_drained: Callable[[], object] | None = None,
    ):
        self.stop_request = stop_request or threading.Event()
        self._handle = handler
        self._when_drained = on_drained if trigger is DRAIN else None
        self._started = threading.Event()
        self._stopping = False
        self._batch_in_hand = -1
        writer = stream.writeStream.foreachBatch(self._on_batch)
        if trigger is DRAIN:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(
                processingTime=f"{trigger // timedelta(milliseconds=1)} milliseconds"
            )
        self.query = writer.start(checkpointLocation=checkpoint)
        self._started.set()

    def wait(self, alongside: "StreamJob | None" = None) -> None:
        """Block until the job is drained or a stop is requested, and raise its error if it fails.

        A job passed as ``alongside`` is stopped with this one, and a failure of either stops both.
        """
        jobs = [self, alongside] if alongside else [self]
        with ExitStack() as stack:
            for job in reversed(jobs):
                stack.callback(job.stop)
            while not self.stop_request.is_set():
                if any(job.query.awaitTermination(_POLL_SECONDS) for job in jobs):
                    break
        if self._when_drained and not self.stop_request.is_set():
            self._when_drained()

    def stop(self) -> None:
        """Wait for the in-flight batch to commit, then stop the job.

        A batch that starts during shutdown is interrupted and completed on restart.
        """
        if not self.query.isActive:
            return
        self._await_first_plan()
        batch_id = self._batch_in_hand
        while not self._is_recorded(batch_id) and not self.query.awaitTermination(
            _POLL_SECONDS
        ):
            continue
        self._stopping = True
        self.query.stop()
        logger.info("Stream %s stopped", self.query.id)

    def _await_first_plan(self) -> None:
        """Wait for the first batch to be planned.

        Spark rejects a checkpoint in which the first batch's offsets are partially written. The
        wait has a timeout because an idle stream on a slow source always has an active trigger.
        """
        deadline = time.monotonic() + _PLANNING_SECONDS
        while self._batch_in_hand < 0 and self.query.status["isTriggerActive"]:
            if (
                self.query.awaitTermination(_POLL_SECONDS)
                or time.monotonic() > deadline
            ):
                return

    def _is_recorded(self, batch_id: int) -> bool:
        progress = self.query.lastProgress
        if progress is None:
            return batch_id < 0
        # An idle stream reports progress under the next batch's ID.
        was_idle = "addBatch" not in progress.durationMs
        return batch_id < progress.batchId if was_idle else batch_id <= progress.batchId

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._started.wait()
        self._batch_in_hand = batch_id
        try:
            self._handle(batch_df, batch_name(self.query.id, batch_id))
        except Exception:
            if not self._stopping:
                logger.exception(
                    "Batch %d of stream %s failed", batch_id, self.query.id
                )
            raise


def batch_name(stream_id: str, batch_id: int) -> str:
    """Return the name that identifies a micro-batch in tables."""
    return f"{stream_id}-{batch_id:09d}"


def failed_with(error: StreamingQueryException, cause: type[Exception]) -> bool:
    """Check whether a stream failed because its handler raised ``cause``.

    Matches on the class name because only the text of the original exception is preserved.
    """
    return cause.__name__ in str(error)
