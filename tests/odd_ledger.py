"""Generate a synthetic, low-cardinality ledger with many ties, duplicates, nulls, boundary values and hot keys."""

from random import Random

from chaintally.functions.calendar import LAST_EPOCH_SECOND
from chaintally.sources.layouts import (
    BLOCKS,
    CONTRACTS,
    HEX_COLUMNS,
    SCAMS,
    TRANSACTIONS,
    Layout,
)
from tests.ledgers import DAY, SEPTEMBER_2015, make_line_rows, feed, line, make_txn

HOT_ADDRESS = "0xa0"
REGULAR_ADDRESSES = [f"0x{number:02x}" for number in range(160, 196)]
ADDRESSES = [
    *REGULAR_ADDRESSES,
    "",
    "0xA1",
    " 0xa1",
    "0xa2 ",
    "0xÉ",
    "0xé",
    "a:b",
    *[HOT_ADDRESS] * 20,
]
MIDNIGHTS = [
    SEPTEMBER_2015 + days * DAY for days in (0, 0, 7, 8, 30, 61, 122, 302, 303)
]
TIMES = [
    0,
    *(
        midnight + offset
        for midnight in MIDNIGHTS
        for offset in (-1, 0, 1, 1800, 3601, 21_600)
    ),
]
BLOCK_NUMBERS = [0, 1, 2, 5, 6, 9, *range(20, 60), 2**40, 2**40 + 2]
CATEGORIES = ["Phishing", "Scamming", "phishing", "Fake, ICO", 'a "b"', " é", "", None]
STATUSES = ["Active", "Offline", "Suspended", "Inactive", "offline", "", None]
SELECTORS = [f"0x{number:08x}" for number in range(8)]
HEX_TEXTS = ["0xaa", "0xaa", "0xbbbb", "0x", "", "f", "0xé😀"]
# Values that randomly replace fields in export lines to simulate dirty data.
NOISY_VALUES = [
    "",
    "nan",
    "1e3",
    " 7 ",
    "+5",
    "2.5",
    ".5",
    "5.",
    "1_000",
    "0x4e20",
    "9" * 39,
    "\t5",
    '"a,b"',
]


class LedgerRandom(Random):
    def maybe(self, value):
        """Return the value, or None with 6% probability."""
        return None if self.random() < 0.06 else value

    def maybe_one(self, values):
        return self.maybe(self.choice(values))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = LedgerRandom(seed)
    txns = _generate_txns(rng)
    contracts = _contracts(rng)
    listings = _generate_listings(rng)
    blocks = _generate_blocks(rng, txns)
    raw_sighashes = [
        "",
        SELECTORS[0],
        f'"{SELECTORS[0]}"',
        '"a,b"',
        '"a,b,,c"',
        '"a,"b"',
    ]
    raw_contracts = [
        {
            **row,
            "address": rng.choice(ADDRESSES),
            "function_sighashes": rng.choice(raw_sighashes),
        }
        for row in contracts
    ]
    raw_txns = txns[400:] + [{**row, "hash": row["hash"] + "0"} for row in txns[:100]]
    return {
        "ledger_txns": rng.with_repeats(txns),
        "ledger_blocks": rng.with_repeats(blocks),
        "ledger_contracts": rng.with_repeats(contracts),
        "scam_listings": rng.with_repeats(listings),
        "scam_feeds": _generate_feeds(rng),
        "txn_lines": _generate_export_lines(rng, TRANSACTIONS, raw_txns),
        "block_lines": _generate_export_lines(rng, BLOCKS, blocks),
        "contract_lines": _generate_export_lines(rng, CONTRACTS, raw_contracts),
        "scam_lines": _generate_export_lines(rng, SCAMS, listings),
        "block_headers": rng.with_repeats(_generate_headers(rng)),
    }


def _generate_txns(rng: LedgerRandom) -> list[dict]:
    missing_blocks = [3, 4, 10, 2**40 + 1, 2**41]
    random_txns = [
        make_txn(
            rng.maybe_one(ADDRESSES),
            rng.maybe_one(ADDRESSES),
            rng.maybe_one([0, 1, 5, 5, 5, 7, 2**63, 10**30 + 1]),
            rng.maybe_one(TIMES),
            hash=f"0x{rng.getrandbits(48):x}",
            nonce=rng.maybe_one([rng.randrange(300), 2**63 - 1]),
            block_number=rng.maybe_one(
                [1, 1, rng.choice(BLOCK_NUMBERS), rng.choice(missing_blocks)]
            ),
            gas=rng.maybe_one([0, 21_000, 21_000, 50_000, 90_001]),
            gas_price=rng.maybe_one([0, 10, 10, 10, 10, 11, 100, 10**20 + 1]),
            input=rng.maybe_one(["0x", "0x1234567", SELECTORS[0], SELECTORS[1] + "ff"]),
        )
        for _ in range(700)
    ]
    return [
        *random_txns,
        make_txn("0xrich", "0xheir", 10**36 + 1, LAST_EPOCH_SECOND, hash="0xlast"),
        make_txn("0xa1", "0xidle", time=LAST_EPOCH_SECOND - 180 * DAY, hash="0xidle"),
        make_txn(
            "0xa1",
            "0xnearly idle",
            time=LAST_EPOCH_SECOND - 180 * DAY + 1,
            hash="0xnearly",
        ),
    ]


def _generate_blocks(rng: LedgerRandom, txns: list[dict]) -> list[dict]:
    def generate_txn_count(number: int) -> int:
        actual_count = sum(row.get("block_number") == number for row in txns)
        return max(0, actual_count + rng.choice([0, 0, 1, -1]))

    return [
        {
            "number": number,
            "hash": f"0x{number:x}",
            "miner": rng.maybe_one(ADDRESSES),
            "size": rng.maybe_one([0, 500, 500, 1000]),
            "timestamp": rng.maybe_one(TIMES),
            "gas_limit": rng.maybe_one([0, 100, 100, 2**62]),
            "gas_used": rng.maybe_one([0, 29, 30, 100, 120, 2**61 - 1]),
            "transaction_count": rng.maybe(generate_txn_count(number)),
            **{name: rng.maybe_one(HEX_TEXTS) for name in HEX_COLUMNS},
        }
        for number in [*BLOCK_NUMBERS[1:], 70, 71]
    ]


def _generate_headers(rng: LedgerRandom) -> list[dict]:
    """Generate headers with nested forks, one skewed height, gaps, and missing or wrong-height parents."""
    hashes_by_number = {
        number: [
            f"0x{rng.getrandbits(32):x}"
            for _ in range(60 if number == 30 else rng.choice([1, 2, 2, 3, 4]))
        ]
        for number in [*BLOCK_NUMBERS, 2**63 - 2, 2**63 - 1]
    }
    return [
        {
            "hash": block_hash,
            "number": number,
            "parent_hash": rng.maybe_one(
                [*hashes_by_number.get(number - 1, []) * 8, "", "0xcut", block_hash]
            ),
            "miner": rng.maybe_one(ADDRESSES),
            "timestamp": rng.maybe_one(TIMES),
            "transaction_count": rng.maybe(rng.randrange(9)),
        }
        for number, block_hashes in hashes_by_number.items()
        for block_hash in block_hashes
    ]


def _contracts(rng: LedgerRandom) -> list[dict]:
    addresses = [
        *rng.choices([*REGULAR_ADDRESSES[:16], HOT_ADDRESS, HOT_ADDRESS, ""], k=60),
        "0xnever",
        "0xidle",
        "0xnearly idle",
    ]
    return [
        {
            "address": address,
            "bytecode": rng.maybe_one(HEX_TEXTS),
            "function_sighashes": rng.maybe(
                [rng.maybe_one(SELECTORS) for _ in range(rng.choice([0, 1, 9, 14]))]
            ),
            "is_erc20": rng.maybe_one([True, False, False, False]),
            "is_erc721": rng.maybe(rng.random() < 0.1),
            "block_number": rng.maybe_one(BLOCK_NUMBERS),
        }
        for address in addresses
    ]


def _generate_listings(rng: LedgerRandom) -> list[dict]:
    random_pairs = [
        (
            rng.choice([*REGULAR_ADDRESSES[10:22], "0xa1", "0xa2 ", "0xÉ", ""]),
            rng.randrange(20),
        )
        for _ in range(30)
    ]
    hot_key_pairs = [(HOT_ADDRESS, scam_id) for scam_id in range(14, 34)]
    return [
        {
            "address": address,
            "id": str(scam_id),
            "category": rng.choice(CATEGORIES),
            "status": rng.choice(STATUSES),
        }
        for address, scam_id in [*random_pairs, *hot_key_pairs, ("0xunpaid", 99)]
    ]


def _generate_feeds(rng: LedgerRandom) -> list[dict]:
    def generate_record() -> dict | None:
        fields = {
            "id": rng.maybe(rng.choice([str, int])(rng.randrange(8, 24))),
            "addresses": rng.maybe(
                [rng.maybe_one(ADDRESSES) for _ in range(rng.choice([0, 1, 3]))]
            ),
            "category": rng.choice(CATEGORIES),
            "status": rng.choice(STATUSES),
        }
        return rng.maybe(
            {name: value for name, value in fields.items() if rng.maybe(True)}
        )

    feeds = [
        feed(
            n,
            rng.choice(TIMES) + rng.choice([0, 0, 0.5]),
            *(generate_record() for _ in range(4)),
        )
        for n in range(60)
    ]
    invalid_bodies = [
        None,
        "",
        "[]",
        '{"success": false}',
        feeds[0]["body"][:-1],
        feeds[1]["body"] + " and more",
    ]
    return feeds + [
        {**feed(100 + n, max(TIMES)), "body": body}
        for n, body in enumerate(invalid_bodies)
    ]


def _generate_export_lines(
    rng: LedgerRandom, layout: Layout, rows: list[dict]
) -> list[dict]:
    """Render rows as four CSV files with noisy values, misplaced headers, and empty, truncated and concatenated lines."""
    csv_lines = [
        line(
            layout,
            **{
                name: rng.choice(NOISY_VALUES) if rng.random() < 0.05 else value
                for name, value in row.items()
            },
        )
        for row in rng.with_repeats(rows)
    ]
    csv_lines += [
        layout.header,
        layout.header,
        "",
        csv_lines[0][:9],
        csv_lines[1] + csv_lines[2],
    ]
    rng.shuffle(csv_lines)
    return [
        row
        for n in range(4)
        for row in make_line_rows(csv_lines[n::4], f"{n}.csv", n % 2, first_id=n * 1000)
    ]
