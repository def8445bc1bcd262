"""Recovery drills that inject a mid-batch failure to verify that a job resumes correctly."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from millrace.jobs.base import FanOutJob
from millrace.sources.backlog import Backlog
from millrace.sources.positions import StartPosition
from millrace.streaming.batches import Batch


class PlannedStop(RuntimeError):
    """Raised by a drill to simulate a failure."""


@dataclass
class RestartDrill:
    """Runs ``job``, injecting one failure just before it writes ``target`` in batch ``batch_number``.

    The batch's other targets are written by the time the job stops. It is then restarted with
    ``restart_at`` as its start position, which its checkpoint must override.
    """

    job: FanOutJob
    target: str
    batch_number: int
    restart_at: StartPosition
    stopped: bool = False

    def run(self, backlog: Backlog) -> None:
        """Replay a backlog through the job. Raise if no failure was injected, since recovery went untested."""
        backlog.play(self)
        if not self.stopped:
            raise RuntimeError(
                f"the drill never stopped: there was no batch {self.batch_number} for {self.target}"
            )

    def catch_up(self, spark: SparkSession) -> None:
        if not self.stopped:
            try:
                replace(self.job, before_write=self._stop_once).catch_up(spark)
                return
            except StreamingQueryException as exc:
                if PlannedStop.__name__ not in str(exc):
                    raise
        replace(self.job, start_at=self.restart_at).catch_up(spark)

    def _stop_once(self, target: str, batch_id: Batch) -> None:
        if (target, batch_id.number) == (self.target, self.batch_number):
            self.stopped = True
            raise PlannedStop(
                f"drill: stopping before {target} in batch {batch_id.number}"
            )
        if self.job.before_write:
            self.job.before_write(target, batch_id)
