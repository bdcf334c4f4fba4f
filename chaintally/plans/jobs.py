"""The six report jobs and the sixteen results that they save, each as ``<name>.json``."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chaintally.analyses import activity, contracts, gas, miners, overhead, scam_value
from chaintally.analyses.transactions import (
    TIME,
    GAS_COLUMNS,
    VALUE_TIME_COLUMNS,
    VALUE_COLUMNS,
    preaggregate,
    preaggregate_for_join,
    select_valid_txns,
)
from chaintally.functions.amounts import AMOUNT
from chaintally.plans.concurrency import run_concurrently
from chaintally.sources.exports import Exports, parse_lines, read_lines
from chaintally.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS
from chaintally.storage.pairs import PairLayout, load_pairs, save_pairs
from chaintally.storage.scratch import materialize

# Output keys for the two scalar results.
OVERHEAD_KEY = "Key"
AVG_GAS_KEY = "key"


class JobInputs:
    """Provides the exports to jobs as DataFrames.

    If transactions or contracts are listed in ``shared``, they are parsed once and materialized as a small table that
    all jobs reuse.
    """

    def __init__(
        self, spark: SparkSession, exports: Exports, shared: Iterable[str] = ()
    ):
        self.spark = spark
        self._exports = exports
        self._locks = {export: Lock() for export in shared}
        self._tables: dict[str, DataFrame] = {}

    def lines(self, export: str) -> DataFrame:
        return read_lines(self.spark, self._exports.location(export))

    def blocks(self, *columns: str) -> DataFrame:
        return parse_lines(self.lines("blocks"), BLOCKS, *columns)

    def scams(self) -> DataFrame:
        return parse_lines(self.lines("scams"), SCAMS)

    def contracts(self) -> DataFrame:
        addresses = parse_lines(self.lines("contracts"), CONTRACTS, "address")
        return (
            self._stored_once("contracts", addresses)
            if "contracts" in self._locks
            else addresses
        )

    def txns(self, columns: tuple[str, ...]) -> DataFrame:
        """Return the transactions with ``to_address`` and at least the given columns."""
        lines = self.lines("transactions")
        if "transactions" not in self._locks:
            return parse_lines(lines, TRANSACTIONS, "to_address", *columns)
        txns = parse_lines(lines, TRANSACTIONS, "to_address", *GAS_COLUMNS)
        return self._stored_once(
            "transactions",
            preaggregate(
                select_valid_txns(txns, VALUE_COLUMNS, "gas", "gas_price", TIME)
            ),
        )

    def _stored_once(self, export: str, rows: DataFrame) -> DataFrame:
        with self._locks[export]:
            if export not in self._tables:
                self._tables[export] = materialize(rows)
        return self._tables[export]


@dataclass(frozen=True)
class Job:
    """A job definition: its input exports, its compute function, and the output layout of each result."""

    exports: tuple[str, ...]
    compute: Callable[[JobInputs], Mapping[str, DataFrame]]
    results: Mapping[str, PairLayout]


def _compute_monthly_activity(inputs: JobInputs) -> dict[str, DataFrame]:
    blocks = inputs.blocks("timestamp", "transaction_count")
    return {
        "monthly_transaction_count": activity.monthly_transaction_count(blocks),
        "monthly_avg_value": activity.monthly_avg_value(
            inputs.txns(VALUE_TIME_COLUMNS)
        ),
    }


def _compute_top_contracts(inputs: JobInputs) -> dict[str, DataFrame]:
    return {
        "top_contracts_by_value": contracts.top_contracts_by_value(
            inputs.txns(VALUE_COLUMNS), inputs.contracts()
        )
    }


def _compute_top_miners(inputs: JobInputs) -> dict[str, DataFrame]:
    return {
        "top_miners_by_size": miners.top_miners_by_size(inputs.blocks("miner", "size"))
    }


def _compute_block_overhead(inputs: JobInputs) -> dict[str, DataFrame]:
    overhead_bits = materialize(overhead.export_overhead_bits(inputs.lines("blocks")))
    return {"block_overhead_bits": overhead_bits.withColumn("key", lit(OVERHEAD_KEY))}


def _compute_contract_gas(inputs: JobInputs) -> dict[str, DataFrame]:
    calls = materialize(
        preaggregate(gas.contract_calls(inputs.txns(GAS_COLUMNS), inputs.contracts()))
    )
    return {
        "contract_monthly_avg_gas_price": gas.monthly_avg_gas_price(calls),
        "contract_monthly_gas": gas.monthly_gas(calls),
        "contract_monthly_value": gas.monthly_value(calls),
        "contract_avg_gas": gas.avg_gas(calls).withColumn("key", lit(AVG_GAS_KEY)),
        "top_contracts_avg_gas": gas.top_contracts_avg_gas(calls),
    }


def _compute_scam_value(inputs: JobInputs) -> dict[str, DataFrame]:
    scams = materialize(inputs.scams())
    payments = materialize(
        preaggregate_for_join(
            select_valid_txns(inputs.txns(VALUE_TIME_COLUMNS), VALUE_TIME_COLUMNS),
            scams,
        )
    )
    revenue = materialize(scam_value.scam_revenue(payments, scams))
    return {
        "scam_value_by_category": scam_value.value_by_category(revenue),
        "scam_value_by_category_month": scam_value.value_by(
            revenue, "category", "month"
        ),
        "scam_value_by_category_status_month": revenue,
        "scam_value_by_category_status": scam_value.value_by(
            revenue, "category", "status"
        ),
        "top_scam_by_value": scam_value.top_scams_by_value(payments, scams),
        "scam_monthly_value": scam_value.monthly_value(revenue),
    }


def _make_layout(*key: str, ranked: bool = False, **value: str) -> PairLayout:
    return PairLayout(dict.fromkeys(key, "string"), value, ranked)


JOBS = {
    "monthly_activity": Job(
        ("blocks", "transactions"),
        _compute_monthly_activity,
        {
            "monthly_transaction_count": _make_layout(
                "month", transaction_count="bigint"
            ),
            "monthly_avg_value": _make_layout("month", avg_value="double"),
        },
    ),
    "top_contracts": Job(
        ("transactions", "contracts"),
        _compute_top_contracts,
        {
            "top_contracts_by_value": _make_layout(
                "address", total_value=AMOUNT, ranked=True
            )
        },
    ),
    "top_miners": Job(
        ("blocks",),
        _compute_top_miners,
        {"top_miners_by_size": _make_layout("miner", total_size="bigint", ranked=True)},
    ),
    "block_overhead": Job(
        ("blocks",),
        _compute_block_overhead,
        {"block_overhead_bits": _make_layout("key", total_bits="bigint")},
    ),
    "contract_gas": Job(
        ("transactions", "contracts"),
        _compute_contract_gas,
        {
            "contract_monthly_avg_gas_price": _make_layout(
                "month", avg_gas_price="double"
            ),
            "contract_monthly_gas": _make_layout("month", total_gas="bigint"),
            "contract_monthly_value": _make_layout(
                "month", total_value=AMOUNT, ranked=True
            ),
            "contract_avg_gas": _make_layout("key", avg_gas="double"),
            "top_contracts_avg_gas": _make_layout(
                "address", total_value=AMOUNT, avg_gas="double", ranked=True
            ),
        },
    ),
    "scam_value": Job(
        ("transactions", "scams"),
        _compute_scam_value,
        {
            "scam_value_by_category": _make_layout(
                "category", total_value=AMOUNT, ranked=True
            ),
            "scam_value_by_category_month": _make_layout(
                "category", "month", total_value=AMOUNT
            ),
            "scam_value_by_category_status_month": _make_layout(
                "category", "status", "month", total_value=AMOUNT
            ),
            "scam_value_by_category_status": _make_layout(
                "category", "status", total_value=AMOUNT
            ),
            "top_scam_by_value": _make_layout("id", total_value=AMOUNT, ranked=True),
            "scam_monthly_value": _make_layout("month", total_value=AMOUNT),
        },
    ),
}

RESULTS = {
    name: layout for job in JOBS.values() for name, layout in job.results.items()
}


def run_job(
    job: Job,
    inputs: JobInputs,
    output: str,
    result_names: Iterable[str] | None = None,
    on_saved: Callable[[str], None] | None = None,
) -> Mapping[str, DataFrame]:
    """Overwrite a job's results (or just ``result_names``) under ``output``, and return all computed DataFrames."""
    results = job.compute(inputs)

    def save(name: str) -> None:
        save_pairs(results[name], result_location(output, name), job.results[name])
        if on_saved:
            on_saved(name)

    run_concurrently(
        inputs.spark, save, job.results if result_names is None else result_names
    )
    return results


def result_location(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}.json"


def load_result(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Load a saved result as a flat DataFrame, with each row's ``position``."""
    return load_pairs(spark, result_location(output, name), RESULTS[name])
