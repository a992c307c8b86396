"""Track a job's completed stages so that they can be skipped on restart."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.concurrency import run_concurrently
from barloom.schemas import LONG, STRING, build_schema
from barloom.sources import storage

log = logging.getLogger(__name__)

STAGES_SCHEMA = build_schema(stage=STRING, row_count=LONG)


@dataclass(frozen=True)
class StageLedger:
    """Records each completed stage as a JSON marker file in ``folder``."""

    spark: SparkSession
    folder: str

    def run_once(self, stage: str, stage_fn: Callable[[], DataFrame]) -> None:
        """Run ``stage_fn`` and record its output row count, unless the stage is already complete.

        ``stage_fn`` must be idempotent: it is rerun if the job stops before the marker is written.
        """
        if storage.exists(self.spark, f"{self.folder}/{stage}.json"):
            log.info("Stage %s is already finished", stage)
            return
        record = {"stage": stage, "row_count": stage_fn().count()}
        storage.write_marker(
            self.spark, self.folder, f"{stage}.json", json.dumps(record)
        )
        log.info("Stage %(stage)s finished with %(row_count)d rows", record)

    def run_each_once(self, stages: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Run independent stages concurrently, each through ``run_once``."""
        tasks = {
            stage: partial(self.run_once, stage, stage_fn)
            for stage, stage_fn in stages.items()
        }
        run_concurrently(self.spark, tasks)

    def stages(self) -> DataFrame:
        """Return the completed stages and their row counts."""
        return self.spark.read.schema(STAGES_SCHEMA).json(self.folder)
