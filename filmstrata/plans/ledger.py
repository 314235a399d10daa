"""A durable log of the outputs completed by the runs in a folder.

The ledger is the source of truth: existing output files do not imply completion. It is append-only:
`runs/<n>.json` is written when run n starts, and `runs/<n>/<output>.json` as each output completes.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from filmstrata.sources import folders

log = logging.getLogger(__name__)

LEDGER_FOLDER = "runs"


@dataclass(frozen=True)
class CompletedOutput:
    """Metadata for a completed output: the run that wrote it and its row count."""

    run: int
    row_count: int


class RunLedger:
    """Tracks the latest `run` number in a folder (0 before the first run) and the outputs `finished` as of that run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = f"{folder}/{LEDGER_FOLDER}"
        self.run = max(
            (
                int(name.partition(".")[0])
                for name in folders.list_names(spark, self._root)
            ),
            default=0,
        )
        self._opening = (
            self._read(f"{self.run}.json")
            if self.run
            else {"arguments": None, "first_run": 1}
        )
        self.finished = {
            name.removesuffix(".json"): CompletedOutput(
                run, self._read(f"{run}/{name}")["row_count"]
            )
            for run in range(self._opening["first_run"], self.run + 1)
            for name in folders.list_names(spark, f"{self._root}/{run}")
        }

    def start_run(self, arguments: Mapping[str, object], resume: bool) -> None:
        """Start the next run. Completed outputs are reused only when resuming a run with the same arguments."""
        arguments = {name: str(value) for name, value in arguments.items()}
        self.run += 1
        if not resume or arguments != self._opening["arguments"]:
            if resume and self.finished:
                log.warning(
                    "run %d had other arguments, so nothing of it is kept", self.run - 1
                )
            self._opening = {"arguments": arguments, "first_run": self.run}
            self.finished = {}
        self._write(f"{self.run}.json", self._opening)

    def produce(self, output_name: str, write_fn: Callable[[], int]) -> None:
        """Call `write_fn` and record the row count it returns, unless the output is already complete."""
        if output_name in self.finished:
            log.info(
                "keeping %s from run %d", output_name, self.finished[output_name].run
            )
            return
        row_count = write_fn()
        self._write(f"{self.run}/{output_name}.json", {"row_count": row_count})
        self.finished[output_name] = CompletedOutput(self.run, row_count)

    def _read(self, name: str) -> dict:
        return json.loads(folders.read_text(self._spark, f"{self._root}/{name}"))

    def _write(self, name: str, entry: dict) -> None:
        folders.write_text(self._spark, f"{self._root}/{name}", json.dumps(entry))
