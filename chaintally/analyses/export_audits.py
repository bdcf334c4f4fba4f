"""Data quality checks on the raw exports, covering lines that the standard reports silently drop."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, size

from chaintally.analyses.transactions import (
    GAS_COLUMNS,
    VALUE_TIME_COLUMNS,
    VALUE_COLUMNS,
    preaggregate,
    recipient,
    select_valid_txns,
)
from chaintally.functions.amounts import zero_if_null
from chaintally.functions.columns import all_not_null
from chaintally.operators.joins import prefilter
from chaintally.sources.exports import (
    HEADER,
    MALFORMED,
    WELL_FORMED,
    has_all_fields,
    inspect_lines,
    parse_lines,
    split_lines,
)
from chaintally.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS, Layout
from chaintally.storage.scratch import materialize

# Validation rules per export. Each maps to the numeric columns it requires, in addition to a correct field count.
BLOCK_RULES = {
    "block_time": ("timestamp", "transaction_count"),
    "block_size": ("size",),
    "block_shape": (),
}
TRANSACTION_RULES = {
    "txn_value": VALUE_COLUMNS,
    "txn_time": VALUE_TIME_COLUMNS,
    "txn_gas": GAS_COLUMNS,
}
CONTRACT_RULES = {"contract_shape": ()}
SCAM_RULES = {"scam_shape": ()}

# Matches two unquoted fields, a quoted list with at least one comma, and three more unquoted fields.
_QUOTED_SELECTORS = r'^([^",]*+,){2}"[^",]*+,[^"]*+"(,[^",]*+){3}\z'


def validate_export_lines(
    block_lines: DataFrame,
    txn_lines: DataFrame,
    contract_lines: DataFrame,
    scam_lines: DataFrame,
) -> DataFrame:
    """Count lines per rule and file by outcome: header, wrong field count, invalid number or accepted."""
    reports = [
        check_rules(block_lines, BLOCKS, BLOCK_RULES),
        check_rules(txn_lines, TRANSACTIONS, TRANSACTION_RULES),
        check_rules(contract_lines, CONTRACTS, CONTRACT_RULES),
        check_rules(scam_lines, SCAMS, SCAM_RULES),
    ]
    return reduce(DataFrame.union, reports)


def check_rules(
    lines: DataFrame, layout: Layout, rules: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Evaluate all validation rules for each file of an export in a single scan."""
    numeric_cols = sorted(
        {name for required_cols in rules.values() for name in required_cols}
    )
    is_well_formed = col("shape") == WELL_FORMED
    file_counts = (
        inspect_lines(lines, layout, *numeric_cols)
        .groupBy("file_name")
        .agg(
            count_if(col("shape") == HEADER).alias("headers"),
            count_if(col("shape") == MALFORMED).alias("wrong_field_count"),
            count_if(is_well_formed).alias("whole"),
            *(
                count_if(is_well_formed & all_not_null(*required_cols)).alias(rule)
                for rule, required_cols in rules.items()
            ),
        )
    )
    rule_counts = file_counts.unpivot(
        file_counts.drop(*rules).columns, list(rules), "rule_name", "accepted"
    )
    bad_number = (col("whole") - col("accepted")).alias("bad_number")
    return rule_counts.select(
        "rule_name", "file_name", "headers", "wrong_field_count", bad_number, "accepted"
    )


def recover_quoted_contracts(
    contract_lines: DataFrame, txn_lines: DataFrame
) -> DataFrame:
    """Return contracts dropped only because of commas in their quoted selector list, with the value they received."""
    is_loaded = has_all_fields(CONTRACTS)
    selector_count = size("fields") - (len(CONTRACTS.fields) - 1)
    dropped_contracts = materialize(
        split_lines(contract_lines)
        .filter(is_loaded | col("line").rlike(_QUOTED_SELECTORS))
        .groupBy(CONTRACTS.column(col("fields"), "address").alias("to_address"))
        .agg(
            bool_or(is_loaded).alias("loaded"),
            F.max(selector_count).alias("selector_count"),
        )
        .filter("NOT loaded")
    )
    valid_txns = select_valid_txns(
        parse_lines(txn_lines, TRANSACTIONS, "to_address", "value"), VALUE_COLUMNS
    )
    return dropped_contracts.join(
        preaggregate(prefilter(valid_txns, dropped_contracts, "to_address")),
        "to_address",
        "left",
    ).select(
        recipient(),
        "selector_count",
        zero_if_null("txn_count").alias("txn_count"),
        zero_if_null("value").alias("total_value"),
    )
