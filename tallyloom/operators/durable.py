"""Checkpoint and log named steps so that a restarted job skips the completed ones."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit

from tallyloom.sources.files import Folder
from tallyloom.sources.store import StoredTable, Workspace, empty_dataframe

LOG_FOLDER = "execution_log"
LOG_SCHEMA = """execution bigint, step_no bigint, step_name string, items bigint, failures bigint,
    counts map<string,bigint>, path string"""


class DurableSteps:
    """Runs the steps of one job execution, checkpointing each result under its step name.

    All steps are stored under the same execution number, so a stale result from an earlier
    execution is never reused. With ``resume``, the latest execution continues; otherwise a new one
    starts. ``write_options`` are passed to Spark's writer.
    """

    def __init__(
        self,
        output: Workspace,
        resume: bool = False,
        write_options: Mapping[str, str] | None = None,
    ):
        self.output = output
        self.write_options = write_options
        self.results: dict[str, DataFrame] = {}
        self.restored: set[str] = set()
        next_execution = output.next_number("steps")
        self.execution = max(next_execution - 1, 0) if resume else next_execution

    def run(
        self, name: str, build: Callable[[], DataFrame], **counts: Column
    ) -> DataFrame:
        """Return a step's checkpointed result, calling ``build`` only if none exists.

        The step's ``step_log`` row records ``items`` (the row count by default), ``failures`` and
        any extra ``counts``. Each can be passed as an aggregate and is collected during the write.
        """
        path = f"{self.output.path}/steps/{name}"
        table = StoredTable(self.output.spark, path, write_options=self.write_options)
        counts = {"items": count("*"), "failures": lit(0), **counts}
        metric_exprs = [
            coalesce(expr, lit(0)).cast("long").alias(key)
            for key, expr in counts.items()
        ]
        df = table.written(self.execution)
        observation = Observation()
        if df is None:
            df = table.replace(
                build().observe(observation, *metric_exprs), self.execution
            )
        else:
            self.restored.add(name)

        log_folder = Folder(self.output.spark, f"{self.output.path}/{LOG_FOLDER}")
        filename = f"{self.execution:06d}-{name}.json"
        if not log_folder.has(filename):
            metrics = (
                df.agg(*metric_exprs).first().asDict()
                if name in self.restored
                else observation.get
            )
            step_info = {
                "execution": self.execution,
                "step_no": len(self.results),
                "step_name": name,
            }
            standard_metrics = {key: metrics.pop(key) for key in ("items", "failures")}
            entry = {
                **step_info,
                **standard_metrics,
                "counts": metrics,
                "path": table.folders()[-1],
            }
            log_folder.write(filename, json.dumps(entry) + "\n")
        self.results[name] = df
        return df

    def log(self) -> DataFrame:
        """Read the ``step_log`` rows for this execution."""
        return step_log(self.output).where(col("execution") == self.execution)


def step_log(output: Workspace) -> DataFrame:
    """Read the metrics and result ``path`` of every completed step across all executions."""
    if not Folder(output.spark, output.path).has(LOG_FOLDER):
        return empty_dataframe(output.spark, LOG_SCHEMA)
    return output.spark.read.json(f"{output.path}/{LOG_FOLDER}", LOG_SCHEMA)
