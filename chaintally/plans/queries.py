"""Entry points for all batch jobs, each run on the tables or exports in one folder.

Each job writes under ``output`` (a new scratch folder by default) and returns its output as a single DataFrame.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chaintally.analyses import queries as analyses
from chaintally.functions.amounts import AMOUNT
from chaintally.plans import derived_tables, loads, scam_list, transaction_merge
from chaintally.plans.jobs import (
    JOBS,
    RESULTS,
    JobInputs,
    load_result,
    result_location,
    run_job,
)
from chaintally.plans.recipient_rollup import FILES_PER_UPDATE, RecipientRollup
from chaintally.plans.report_run import (
    describe_results,
    run_reports,
    run_reports_in_store,
)
from chaintally.sources.exports import Exports, read_lines
from chaintally.sources.ledger import Ledger
from chaintally.sources.object_store import ObjectStore
from chaintally.storage.pairs import PairLayout, load_pairs, save_pairs
from chaintally.storage.scratch import scratch_folder


def monthly_activity_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the monthly transaction counts and mean values from the raw exports."""
    counts, means = (
        series.drop("position")
        for series in _run_and_load_results(
            spark, folder, output, "monthly_activity"
        ).values()
    )
    return counts.join(means, "month", "full")


def top_contracts_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the top ten contracts in the raw exports by total value received."""
    return _run_and_load_results(spark, folder, output, "top_contracts")[
        "top_contracts_by_value"
    ]


def top_miners_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the top ten miners in the raw export by total block size."""
    return _run_and_load_results(spark, folder, output, "top_miners")[
        "top_miners_by_size"
    ]


def block_overhead_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the size in bits of the raw export's hex columns, and also report how much its headers would add."""
    inputs = JobInputs(spark, Exports.in_folder(spark, folder))
    return run_job(JOBS["block_overhead"], inputs, _resolve_output(spark, output))[
        "block_overhead_bits"
    ].drop("key")


def contract_gas_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save five results on the gas, gas price and value of contract calls in the raw exports."""
    return _union_results(
        {
            name: result.select(
                col(next(iter(RESULTS[name].key))).alias("group_key"),
                *_total_and_mean(RESULTS[name]),
                when(lit(RESULTS[name].ranked), col("position")).alias("position"),
            )
            for name, result in _run_and_load_results(
                spark, folder, output, "contract_gas"
            ).items()
        }
    )


def scam_value_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save six results on the value sent to scams by transactions in the raw export."""
    results = _union_results(_run_and_load_results(spark, folder, output, "scam_value"))
    return results.select(
        "analysis", "category", "status", "month", "id", "total_value"
    )


def all_reports_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all six report jobs, or resume an interrupted run, and summarize the sixteen saved results."""
    output = _resolve_output(spark, output)
    return describe_results(
        spark, output, run_reports(spark, Exports.in_folder(spark, folder), output)
    )


def object_store_access(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all six report jobs on the buckets configured in the environment, or on ``folder`` if there are none."""
    store = ObjectStore.from_environment()
    return (
        run_reports_in_store(spark, store)
        if store
        else all_reports_run(spark, folder, output)
    )


def result_json_roundtrip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save three reports (scalar key, nested key and nested value) as JSON and load them back as one DataFrame."""
    output = _resolve_output(spark, output)

    def save_and_reload(
        name: str,
        report: DataFrame,
        layout: PairLayout,
        order_by: list[str] | None = None,
    ) -> DataFrame:
        save_pairs(report, result_location(output, name), layout, order_by)
        key_columns = [
            col(key).alias(f"key_{index}")
            for index, key in enumerate(layout.key, start=1)
        ]
        pairs = load_pairs(spark, result_location(output, name), layout)
        return pairs.select("position", *key_columns, *_total_and_mean(layout))

    monthly_counts = analyses.monthly_transaction_count(spark, folder)
    scam_totals = analyses.scam_value_by_category_status(spark, folder)
    top_contracts = analyses.top_contracts_avg_gas(spark, folder)
    results = {
        "monthly": save_and_reload(
            "monthly", monthly_counts, RESULTS["monthly_transaction_count"]
        ),
        "status": save_and_reload(
            "status",
            scam_totals,
            RESULTS["scam_value_by_category_status"],
            ["status", "category"],
        ),
        "contracts": save_and_reload(
            "contracts", top_contracts, RESULTS["top_contracts_avg_gas"]
        ),
    }
    return _union_results(results).select(
        "analysis", "position", "key_1", "key_2", "total", "mean"
    )


def load_blocks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw block export into a typed table."""
    return loads.load_blocks(
        _read_export_lines(spark, folder, "blocks"), _resolve_output(spark, output)
    ).rows


def load_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw transaction export into a typed table, partitioned by month."""
    return loads.load_transactions(
        _read_export_lines(spark, folder, "transactions"),
        _resolve_output(spark, output),
    ).rows


def load_contracts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw contract export into a typed table."""
    return loads.load_contracts(
        _read_export_lines(spark, folder, "contracts"), _resolve_output(spark, output)
    ).rows


def load_scams(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the scam CSV into a typed table."""
    return loads.load_scams(
        _read_export_lines(spark, folder, "scams"), _resolve_output(spark, output)
    ).rows


def scam_feed_to_csv_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten the downloaded scam reports and write them as the scam CSV."""
    return scam_list.convert_feeds(
        Ledger(spark, folder).feeds, _resolve_output(spark, output)
    )


def scams_csv_roundtrip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the scam listings as the scam CSV and read it back. Empty fields are read as null."""
    location = f"{_resolve_output(spark, output)}/scams.csv"
    scam_list.write_scam_csv(Ledger(spark, folder).scams, location)
    return scam_list.read_scam_csv(spark, location)


def merge_scam_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the scam list from the downloaded reports."""
    ledger = Ledger(spark, folder)
    return scam_list.merge_feeds(
        ledger.feeds, _resolve_output(spark, output), initial=ledger.scams
    )


def merge_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw transaction export into a table seeded from the typed ledger."""
    txn_lines = read_lines(
        spark, Exports.in_folder(spark, folder).location("transactions"), numbered=False
    )
    return transaction_merge.upsert_transactions(
        txn_lines, _resolve_output(spark, output), initial=Ledger(spark, folder).txns
    )


def incremental_recipient_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add new transaction files to the totals per recipient and month, in batches of at most a third of the files."""
    export_location = Exports.in_folder(spark, folder).location("transactions")
    rollup = RecipientRollup(spark, _resolve_output(spark, output))
    batch_size = max(1, rollup.new_files(export_location).count() // 3)
    rollup.catch_up(export_location, min(batch_size, FILES_PER_UPDATE))
    return rollup.totals()


def scam_status_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the status history of each scam."""
    return derived_tables.export_status_history(
        Ledger(spark, folder).feeds, _resolve_output(spark, output)
    )


def slim_blocks_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the blocks without their hex columns, and report the space saved."""
    return derived_tables.export_slim_blocks(
        Ledger(spark, folder).blocks, _resolve_output(spark, output)
    )


def main_chain_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resolve forks with the longest-chain rule, and store the blocks that were not orphaned."""
    return derived_tables.export_main_chain(
        Ledger(spark, folder).table("block_headers"), _resolve_output(spark, output)
    )


def _resolve_output(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "output")


def _read_export_lines(spark: SparkSession, folder: str, export: str) -> DataFrame:
    return read_lines(spark, Exports.in_folder(spark, folder).location(export))


def _run_and_load_results(
    spark: SparkSession, folder: str, output: str | None, job_name: str
) -> dict[str, DataFrame]:
    """Run a report job and read its results back."""
    output = _resolve_output(spark, output)
    result_names = run_reports(
        spark, Exports.in_folder(spark, folder), output, [job_name]
    )
    return {name: load_result(spark, output, name) for name in result_names}


def _union_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the results, tagging each with its name in the ``analysis`` column. Missing columns are filled with null."""
    tagged_results = (
        result.select(lit(name).alias("analysis"), "*")
        for name, result in results.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_results
    )


def _total_and_mean(layout: PairLayout) -> list[Column]:
    """Return a result's integer value column as ``total`` and its double column as ``mean``, each null if absent."""
    total = next(
        (
            col(name)
            for name, data_type in layout.value.items()
            if data_type != "double"
        ),
        lit(None),
    )
    mean = next(
        (
            col(name)
            for name, data_type in layout.value.items()
            if data_type == "double"
        ),
        lit(None),
    )
    return [total.cast(AMOUNT).alias("total"), mean.cast("double").alias("mean")]
