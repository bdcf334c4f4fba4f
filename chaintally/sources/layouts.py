"""The positional layouts of the four CSV exports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from chaintally.functions.numbers import (
    parse_amount,
    parse_flag,
    parse_integer,
    parse_quantity,
    parse_seconds,
    parse_whole_seconds,
)


def unchanged(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV line, with a parser for each field that becomes a column."""

    fields: tuple[str, ...]
    columns: Mapping[str, Callable[[Column], Column]]
    titles: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        """The header line, built from ``titles`` if set and from the field names otherwise."""
        return ",".join(self.titles or self.fields)

    def column(self, fields: Column, name: str) -> Column:
        """Parse the typed column ``name`` from a split line, which must have the expected number of fields."""
        return self.columns[name](fields[self.fields.index(name)])


# A block's hash and bloom filter columns, which none of the analyses need.
HEX_COLUMNS = (
    "sha3_uncles",
    "logs_bloom",
    "transactions_root",
    "state_root",
    "receipts_root",
)

BLOCKS = Layout(
    fields=(
        "number",
        "hash",
        "parent_hash",
        "nonce",
        *HEX_COLUMNS,
        "miner",
        "difficulty",
        "total_difficulty",
        "size",
        "extra_data",
        "gas_limit",
        "gas_used",
        "timestamp",
        "transaction_count",
        "base_fee_per_gas",
    ),
    columns={
        "number": parse_integer,
        **dict.fromkeys(HEX_COLUMNS, unchanged),
        "miner": unchanged,
        "size": parse_quantity,
        "timestamp": parse_whole_seconds,
        "transaction_count": parse_integer,
    },
)

TRANSACTIONS = Layout(
    fields=(
        "hash",
        "nonce",
        "block_hash",
        "block_number",
        "transaction_index",
        "from_address",
        "to_address",
        "value",
        "gas",
        "gas_price",
        "input",
        "block_timestamp",
        "max_fee_per_gas",
        "max_priority_fee_per_gas",
        "transaction_type",
    ),
    columns={
        "hash": unchanged,
        "block_number": parse_integer,
        "from_address": unchanged,
        "to_address": unchanged,
        "value": parse_amount,
        "gas": parse_quantity,
        "gas_price": parse_amount,
        "block_timestamp": parse_seconds,
    },
)

CONTRACTS = Layout(
    fields=(
        "address",
        "bytecode",
        "function_sighashes",
        "is_erc20",
        "is_erc721",
        "block_number",
    ),
    columns={
        "address": unchanged,
        "bytecode": unchanged,
        "is_erc20": parse_flag,
        "is_erc721": parse_flag,
        "block_number": parse_integer,
    },
)

SCAMS = Layout(
    fields=("address", "id", "category", "status"),
    columns={
        "address": unchanged,
        "id": unchanged,
        "category": unchanged,
        "status": unchanged,
    },
    titles=("Address", "Id", "Cat", "Status"),
)
