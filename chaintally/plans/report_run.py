"""Run multiple report jobs as a single resumable run."""

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chaintally.plans.concurrency import run_concurrently
from chaintally.plans.jobs import JOBS, RESULTS, JobInputs, load_result, run_job
from chaintally.sources.exports import Exports
from chaintally.sources.object_store import ObjectStore
from chaintally.storage.files import HadoopPath
from chaintally.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)


class RunJournal:
    """Tracks which results the current run has saved, using marker files in the output folder.

    The previous run is resumed if it is unfinished and has the same fingerprint. Otherwise a new run starts.
    """

    def __init__(self, output: HadoopPath, fingerprint: str):
        runs = (output / "_runs" / "*").matches()
        if (
            runs
            and runs[-1].name.endswith(fingerprint)
            and not (runs[-1] / "finished").exists()
        ):
            self._folder = runs[-1]
            logger.info("continuing the stopped run %s", self._folder.name)
        else:
            run_number = int(runs[-1].name.partition("-")[0]) + 1 if runs else 1
            self._folder = output / "_runs" / f"{run_number:08d}-{fingerprint}"
            self.note("started")

    def note(self, event: str) -> None:
        """Write a marker file for an event: ``started``, ``finished`` or the name of a saved result."""
        (self._folder / event).write_text("")

    def has(self, event: str) -> bool:
        return (self._folder / event).exists()


def run_reports(
    spark: SparkSession,
    exports: Exports,
    output: str,
    jobs: Sequence[str] | None = None,
) -> list[str]:
    """Run the named jobs (all by default) and return the names of their results.

    If the previous run in ``output`` was interrupted and had the same jobs and inputs, only its missing results are
    computed. Otherwise the existing results are overwritten, each document atomically.
    """
    selected_jobs = {name: JOBS[name] for name in jobs or JOBS}
    journal = RunJournal(
        HadoopPath(spark, output), _fingerprint(spark, exports, selected_jobs)
    )
    pending = {
        name: missing_results
        for name, job in selected_jobs.items()
        if (
            missing_results := [
                result for result in job.results if not journal.has(result)
            ]
        )
    }
    reader_counts = Counter(export for name in pending for export in JOBS[name].exports)
    inputs = JobInputs(
        spark,
        exports,
        shared=[export for export, count in reader_counts.items() if count > 1],
    )
    with scratch_scope():
        run_concurrently(
            spark,
            lambda name: run_job(
                JOBS[name], inputs, output, pending[name], journal.note
            ),
            pending,
        )
    journal.note("finished")
    return [name for job in selected_jobs.values() for name in job.results]


def run_reports_in_store(
    spark: SparkSession, store: ObjectStore, jobs: Sequence[str] | None = None
) -> DataFrame:
    """Run report jobs with object store buckets as input and output, and summarize the saved results."""
    store.connect(spark)
    return describe_results(
        spark, store.output(), run_reports(spark, store.exports(), store.output(), jobs)
    )


def describe_results(
    spark: SparkSession, output: str, result_names: Iterable[str]
) -> DataFrame:
    """Return one row per saved result, with its key-value pair count and the sum of its first value column."""
    summaries = (
        load_result(spark, output, name).agg(
            lit(name).alias("analysis"),
            F.count("*").alias("pair_count"),
            F.sum(next(iter(RESULTS[name].value))).cast("double").alias("value_sum"),
        )
        for name in result_names
    )
    return reduce(DataFrame.union, summaries)


def _fingerprint(spark: SparkSession, exports: Exports, jobs: Iterable[str]) -> str:
    """Hash the job names together with the names, sizes and modification times of their input files."""
    locations = {
        export: exports.location(export)
        for name in jobs
        for export in JOBS[name].exports
    }
    input_files = {
        export: [path.files() for path in HadoopPath(spark, location).matches()]
        for export, location in locations.items()
    }
    return hashlib.sha256(
        json.dumps([sorted(jobs), input_files], sort_keys=True).encode()
    ).hexdigest()[:16]
