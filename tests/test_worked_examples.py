"""Test the analyses on small synthetic ledgers, using hand-computed results for each rule's boundary cases."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from hashlib import sha256

import pytest

from chaintally.analyses.scam_status import SMALL_SCAM_COUNT
from chaintally.catalog import discover_queries
from chaintally.sources.layouts import BLOCKS, SCAMS, TRANSACTIONS
from tests.comparison import assert_rows
from tests.ledgers import (
    DAY,
    SEPTEMBER_2015,
    at,
    make_line_rows,
    feed,
    line,
    make_txn,
    write_ledger,
)

OCTOBER = SEPTEMBER_2015 + 30 * DAY
NOVEMBER = SEPTEMBER_2015 + 61 * DAY
WEEK = 7 * DAY

# Maps each example title to its query name, expected rows and input tables.
EXAMPLES: dict[str, tuple[str, list[tuple], dict]] = {}


def example(title: str, expected_rows: list[tuple], **tables: list) -> None:
    EXAMPLES[title] = title.partition(":")[0], expected_rows, tables


def block(number, miner="m", time=SEPTEMBER_2015, **overrides):
    return {
        "number": number,
        "hash": f"h{number}",
        "miner": miner,
        "timestamp": time,
        **overrides,
    }


def listed(*addresses):
    return [(address,) for address in addresses]


example(
    "monthly_series_report: a series is null where it has no rows",
    [
        ("1970-01", 1, 0, None, None, None, None, None),
        ("2015-09", 2, None, 5.0, 6, 10.0, 42_000, 8),
    ],
    ledger_blocks=[block(0, time=0, transaction_count=0), block(1)],
    ledger_txns=[make_txn("a", "c", 4), make_txn("a", "s", 6, gas=None)],
    ledger_contracts=listed("c", "c"),
    scam_listings=[("s", "1")],
)
example(
    "monthly_traffic_mix: a listed contract is a scam, and no time is a month",
    [
        ("2015-09", "creation", 2, 1, 42_000, 10.0, 0.5),
        ("2015-09", "scam", 1, 1, 21_000, 10.0, 0.25),
        ("2015-09", "contract", 1, 1, 0, None, 0.25),
        (None, "plain", 1, 1, 21_000, 10.0, 1.0),
    ],
    ledger_txns=[
        make_txn("a", None),
        make_txn("a", "", None),
        make_txn("a", "s"),
        make_txn("a", "c", gas=None, gas_price=None),
    ]
    * 2
    + [make_txn("a", "b", time=None)],
    ledger_contracts=listed("c", "s"),
    scam_listings=[("s", "1"), ("s", "2")],
)
example(
    "monthly_traffic_mix: repeated and single transactions add up, and null hashes are copies",
    [
        ("2015-09", "contract", 3, 7, 63_000, 25.0, 0.6),
        ("2015-09", "creation", 2, 24, 42_000, 10.0, 0.4),
    ],
    ledger_txns=[
        make_txn("a", "c", 1, gas_price=40),
        make_txn("a", "c", 2, hash=None),
        make_txn("a", None, 8, hash=None),
    ]
    * 2
    + [make_txn("a", "c", 4, gas_price=None), make_txn(None, "", 16, hash="")],
    ledger_contracts=listed("c", "c", "", None),
)
example(
    "contract_value_ranking: repeats multiply, ties go by address, and uncalled contracts count",
    [("c", 1, 4, 4, 0.5), ("d", 2, 4, 8, 1.0), ("b", 3, 0, 8, 1.0)],
    ledger_txns=[make_txn("a", "d", 2), make_txn("a", "c", 4)],
    ledger_contracts=listed("b", "c", "d", "d"),
)
example(
    "monthly_top_contracts: the place before may exceed ten, and needs the very month before",
    [
        *(
            ("2015-08", index + 1, address, 1, None)
            for index, address in enumerate("abcdefghij")
        ),
        ("2015-09", 1, "k", 5, 11),
        ("2015-11", 1, "k", 1, None),
    ],
    ledger_txns=[
        make_txn("x", recipient, time=SEPTEMBER_2015 - 1) for recipient in "abcdefghijk"
    ]
    + [make_txn("x", "k", 5), make_txn("x", "k", 1, NOVEMBER)],
    ledger_contracts=listed(*"abcdefghijk"),
)
example(
    "dormant_contracts: exactly 180 days is dormant",
    [("idle", 1, 0, 0, 180), ("never", 0, 0, None, None)],
    ledger_txns=[
        make_txn("a", "idle", None, 0),
        make_txn("a", "used", 1, 1),
        make_txn("a", "never", 1, None),
    ]
    + [make_txn("a", "b", 1, 180 * DAY)],
    ledger_contracts=listed("idle", "used", "never"),
)
example(
    "contract_clone_families: two distinct addresses with real code",
    [(sha256(b"0xabc").hexdigest(), 2, "a", 12, 1, 7)],
    ledger_txns=[make_txn("x", "b", 7)] * 2,
    ledger_contracts=[
        ("a", "0xabc"),
        ("b", "0xabc"),
        ("b", "0xabc"),
        ("c", "0x"),
        ("d", "0x"),
        *[("e", "0xff")] * 2,
    ],
)
example(
    "top_contract_audience_overlap: leaders appear in both directions, and nameless senders in none",
    [("c", "d", 1, 1 / 3, 0.25), ("d", "c", 1, 0.5, 0.25)],
    ledger_txns=[make_txn(sender, "c") for sender in [*"ppqr", ""]]
    + [make_txn(sender, "d") for sender in [*"ps", "", None]],
    ledger_contracts=listed("c", "d", "d"),
)
example(
    "similar_contract_interfaces: exactly four fifths is similar",
    [("a,b,c,d", "a,b,c,d,e", 0.8, 2, 1)],
    ledger_contracts=[
        (str(n), None, list(selectors))
        for n, selectors in enumerate(["abcd", "dcbaa", "abcde", "abc", ""])
    ],
)
example(
    "top_contracts_vs_avg_gas: the overall mean is no mean of means",
    [(1, "d", 9, 50.0, 20.0), (2, "c", 3, 10.0, 20.0)],
    ledger_txns=[make_txn("a", "c", gas=10)] * 3
    + [make_txn("a", "d", 9, gas=50), make_txn("a", "d", 9, gas_price=None)],
    ledger_contracts=listed("c", "d"),
)
example(
    "contract_method_gas: an even count takes the lower median, and nine characters are no selector",
    [("c", "0x12345678", 4, 16, 4.0, 2, 10, 0.8), ("c", "", 1, 4, 4.0, 4, 4, 0.2)],
    ledger_txns=[
        make_txn("a", "c", gas=gas, input="0x12345678ff") for gas in (10, 1, 3, 2)
    ]
    + [make_txn("a", "c", gas=4, input="0x1234567")],
    ledger_contracts=listed("c", "c"),
)
example(
    "monthly_gas_by_contract_kind: being a collectible outranks being a token",
    [
        ("2015-09", "collectible", 1, 1, 1, 0.1),
        ("2015-09", "token", 1, 2, 5, 0.5),
        ("2015-09", "other", 1, 1, 4, 0.4),
    ],
    ledger_txns=[
        make_txn("a", recipient, gas=gas)
        for recipient, gas in [
            ("both", 1),
            ("token", 2),
            ("token", 3),
            ("none", 4),
            ("x", 5),
        ]
    ],
    ledger_contracts=[
        ("both", "", [], True, False),
        ("both", "", [], None, True),
        ("token", "", [], True),
        ("none",),
    ],
)
example(
    "gas_price_by_block_fullness: full blocks join the top band",
    [("2015-09", 90, 2, 2, 20.0), ("2015-09", 80, 1, 0, None)],
    ledger_blocks=[
        block(n, gas_used=gas_used, gas_limit=100)
        for n, gas_used in enumerate((100, 90, 89))
    ],
    ledger_txns=[make_txn("a", "b", block_number=0, gas_price=30)] * 2
    + [make_txn("a", "b", block_number=1)],
)
example(
    "daily_gas_price_trend: the week reaches six days back and no further",
    [
        (date(2015, 9, 1), 2, 4.0, 2, 5.0, 4.0),
        (date(2015, 9, 7), 1, 10.0, 10, 10.0, 6.0),
        (date(2015, 9, 8), 1, 0.0, 0, None, 5.0),
    ],
    ledger_txns=[
        make_txn("a", "b", time=SEPTEMBER_2015 + offset, gas=gas, gas_price=price)
        for offset, gas, price in [
            (0, 1, 2),
            (DAY - 1, 3, 6),
            (6 * DAY, 1, 10),
            (WEEK, 0, 0),
        ]
    ],
)
example(
    "gas_price_overpayments: exactly ten times the median, among five distinct transactions",
    [("1-4", 1, "a", 30, 3, 54)],
    ledger_txns=[
        make_txn(
            "a",
            "b",
            hash=f"{number}-{index}",
            block_number=number,
            gas=2,
            gas_price=price,
        )
        for number, prices in {
            1: (1, 2, 3, 29, 30),
            2: (1, 1, 1, 99),
            3: (0, 0, 0, 5, 5, 99),
        }.items()
        for index, price in [*enumerate(prices)] * 2
    ],
)
example(
    "monthly_miner_concentration: exactly half is no majority",
    [("2015-09", 3, 8, "z", 0.5, 0.375, 2), ("1970-01", 2, 2, "a", 0.5, 0.5, 2)],
    ledger_blocks=[
        block(1, "z", size=4),
        block(2, "a", size=2),
        block(3, "b", size=2),
        block(4, "c", size=0),
    ]
    * 2
    + [block(5, "b", 0, size=1), block(6, "a", 0, size=1)],
)
example(
    "miner_monthly_fees: a block is empty whatever it declares, and the block's month counts",
    [("m", "2015-09", 2, 1, 2, 210_000)],
    ledger_blocks=[block(1), block(2, transaction_count=5), block(3, None)],
    ledger_txns=[make_txn("a", "b", time=0, block_number=1)] * 2
    + [make_txn("a", "b", block_number=1, gas=None)],
)
example(
    "address_flow_profiles: a transfer to itself counts on both sides, and a creation on one",
    [("a", False, 1, 2, 3, 6, 1, 2, 5, 9), ("c", True, 1, 0, 0, 0, 1, 0, None, None)],
    ledger_txns=[
        make_txn("a", "a", 2, 5),
        make_txn("a", "", 4, 9),
        make_txn("a", "c", None, None),
    ]
    * 2,
    ledger_contracts=listed("c"),
)
example(
    "address_flow_profiles: repeated and single transfers make one partner, and null hashes are copies",
    [("a", False, 0, 0, 3, 7, 0, 1, 5, 9), ("b", False, 4, 15, 0, 0, 1, 0, 3, 9)],
    ledger_txns=[make_txn("a", "b", 1, 5), make_txn("a", "b", 2, 7, hash=None)] * 2
    + [make_txn("a", "b", 4, 9), make_txn(None, "b", 8, 3), make_txn("", None)],
)
example(
    "address_running_balance: flows that cancel still give a row",
    [
        ("a", date(2015, 8, 31), -5, -5),
        ("a", date(2015, 9, 1), 0, -5),
        ("b", date(2015, 8, 31), 7, 7),
    ],
    ledger_txns=[
        make_txn("a", "b", 5, SEPTEMBER_2015 - 1),
        make_txn(None, "b", 2, SEPTEMBER_2015 - 1),
        make_txn("a", "a", 3),
        make_txn("b", "c", 0),
    ],
)
example(
    "address_running_balance: repeated and single transfers share a day, and null hashes are copies",
    [
        ("a", date(2015, 9, 1), -7, -7),
        ("a", date(2015, 9, 2), -8, -15),
        ("b", date(2015, 9, 1), 23, 23),
    ],
    ledger_txns=[
        make_txn("a", "b", 1),
        make_txn("a", "b", 2, hash=None),
        make_txn("a", "", 8, SEPTEMBER_2015 + DAY),
    ]
    * 2
    + [
        make_txn("a", "b", 4),
        make_txn(None, "b", 16, hash=None),
        make_txn("a", "b", None),
        make_txn("a", "b", time=None),
        make_txn("", None),
    ],
)
example(
    "sender_cohort_retention: months are the calendar's",
    [("2015-08", 0, 2, 2, 1.0), ("2015-08", 1, 1, 2, 0.5), ("2015-08", 3, 1, 2, 0.5)],
    ledger_txns=[
        make_txn(sender, "x", time=SEPTEMBER_2015 - 1) for sender in ("a", "b", "")
    ]
    + [make_txn("a", "x"), make_txn("a", "x"), make_txn("b", "x", time=NOVEMBER)],
)
example(
    "round_trip_transfers: exactly a week counts, and so does the same second",
    [("a", "b", 3, 1, 5), ("c", "d", 1, 1, 1), ("d", "c", 1, 1, 1)],
    ledger_txns=[make_txn("a", "b", value, 0) for value in (5, 6, 7)]
    + [
        make_txn("b", "a", 5, WEEK),
        make_txn("b", "a", 6, WEEK + 1),
        make_txn("b", "a", 8, 1),
        make_txn("c", "d"),
        make_txn("d", "c"),
    ],
)
example(
    "sender_nonce_gaps: a sender starts at zero",
    [("a", 0, 1, 2), ("a", 4, 4, 1)],
    ledger_txns=[make_txn("a", "x", nonce=nonce) for nonce in (5, 2, 3, 3, None)]
    + [make_txn("b", "x", nonce=0)],
)

_LABELLED_SCAMS = {
    "ledger_txns": [
        make_txn("a", "s", 1),
        make_txn("a", "t", 6),
        make_txn("a", "s", 0, OCTOBER),
        make_txn("a", "s", 50, None),
    ],
    "scam_listings": [("s", "1", None, "Active")] * 2
    + [("t", "2", "P", "Active"), ("t", "3", "P", "active")],
}
example(
    "scam_category_trend: null is a category, and a month of nothing has no shares",
    [
        (None, "2015-09", 2, 1 / 7, 2),
        ("P", "2015-09", 12, 6 / 7, 12),
        (None, "2015-10", 0, None, 2),
    ],
    **_LABELLED_SCAMS,
)
example(
    "scam_status_timeline: null comes first, and other spellings are left out",
    [
        ("Active", None, "2015-09", 2, 1),
        ("Active", "P", "2015-09", 6, 2),
        ("Active", None, "2015-10", 0, 3),
    ],
    **_LABELLED_SCAMS,
)
example(
    "scam_status_summary: labels sort by code point",
    [(None, "Active", 2, 1), ("P", "Active", 6, 2), ("P", "active", 6, 3)],
    **_LABELLED_SCAMS,
)

# Both queries switch strategy when many scams share an address, so cover both code paths.
for _scams in (1, SMALL_SCAM_COUNT + 1):
    _ids = [str(number) for number in range(_scams)]
    example(
        f"scam_profiles: exactly half is half way, with {_scams} on an address",
        [
            *((scam_id, 2, 3, 10, 2, 10, 20, 30) for scam_id in _ids),
            ("unpaid", 1, 0, 0, 0, None, None, None),
        ],
        ledger_txns=[
            make_txn("a", "s", 2, 10),
            make_txn("a", "t", 3, 20),
            make_txn("b", "s", 5, 30),
            make_txn("c", "u", 0),
        ]
        * 2,
        scam_listings=[(address, scam_id) for scam_id in _ids for address in "sst"]
        + [("u", "unpaid")],
    )
    example(
        f"scam_value_by_status_at_payment: a sighting holds from its very second, with {_scams} on an address",
        [
            ("2015-09", status, _scams, _scams, value * _scams)
            for status, value in [(None, 1), ("Up", 2), ("Down", 4)]
        ],
        ledger_txns=[
            make_txn("a", "s", value, SEPTEMBER_2015 + offset)
            for value, offset in [(1, 9), (2, 10), (4, 11)]
        ]
        * 2,
        scam_listings=[("s", scam_id, None, "Listed") for scam_id in _ids] * 2,
        scam_feeds=[
            feed(
                feed_id,
                SEPTEMBER_2015 + offset,
                *({"id": scam_id, "status": status} for scam_id in _ids),
            )
            for feed_id, (offset, status) in enumerate(
                [(10, "Zed"), (10, "Up"), (10.5, "Down")]
            )
        ],
    )

example(
    "scam_repeat_victims: two addresses make a repeat victim, who is not itself listed",
    [("a", 2, 2, 3, 3, ["P"])],
    ledger_txns=[
        make_txn(*address_pair)
        for address_pair in ("as", "as", "at", "bs", "bs", "ss", "st")
    ]
    + [make_txn("b", "t", 0)],
    scam_listings=[("s", "1", "P"), ("t", "1", "P"), ("t", "2", None)],
)
example(
    "scam_cash_out_delay: the same second counts, and a tie goes to the smaller hash",
    [
        ("p1", "s", 1, "o1", "y", 5),
        ("p2", "s", 1, "o1", "y", 0),
        ("p3", "s", 1, None, None, None),
    ],
    ledger_txns=[
        make_txn("a", "s", 1, time, hash=f"p{number}")
        for number, time in enumerate((5, 10, 11), start=1)
    ]
    + [
        make_txn("s", "x", 1, 10, hash="o2"),
        make_txn("s", "y", 1, 10, hash="o1"),
        make_txn("s", "", 1, 12),
        make_txn("s", "z", 0, 12),
    ],
    scam_listings=[("s", "1"), ("s", "2")],
)
example(
    "scam_status_history: a status that returns starts a new run",
    [
        (
            "7",
            at(start).replace(tzinfo=None),
            end and at(end).replace(tzinfo=None),
            status,
            observation_count,
        )
        for start, end, status, observation_count in [
            (1, 3, "Up", 2),
            (3, 4, "Down", 1),
            (4, None, "Up", 1),
        ]
    ],
    scam_feeds=[
        feed(feed_id, time, {"id": 7, "status": status})
        for feed_id, (time, status) in enumerate(
            [(1, "Up"), (2, "Up"), (3, "Up"), (3, "Down"), (4, "Up"), (5, None)]
        )
    ],
)
example(
    "flatten_scam_reports: repeats stay, and a record that is no object spoils nothing",
    [(1, "s", "7", None, "Up")] * 2 + [(1, "t", "8", None, None)],
    scam_feeds=[
        feed(
            1,
            0,
            {"id": 7, "addresses": ["s", "s"], "status": "Up"},
            5,
            [],
            {"id": "8", "addresses": ["t"]},
        )
    ],
)
example(
    "block_transaction_reconciliation: every finding, and none for an empty block",
    [
        (1, None, 0, "no_count"),
        (2, 2, 1, "too_few"),
        (3, 0, 1, "too_many"),
        (9, None, 1, "no_block"),
    ],
    ledger_blocks=[
        block(number, transaction_count=count)
        for number, count in enumerate((0, None, 2, 0, 1))
    ],
    ledger_txns=[
        make_txn("a", "b", block_number=number) for number in (2, 3, 4, 9, None)
    ]
    * 2,
)
example(
    "missing_block_ranges: only between the smallest and the largest block",
    [(3, 3, 1, 1), (6, 2**40 - 1, 2**40 - 6, 0)],
    ledger_blocks=[block(number) for number in (2, 4, 4, 5, 2**40)],
    ledger_txns=[make_txn("a", "b", block_number=number) for number in (1, 3, 4, 2**41)]
    * 2,
)
example(
    "block_chain_breaks: every finding, and none for a sound link or after a gap",
    [
        ("ledger_blocks", 2, "h2", "a", "h1", 1, "unknown_parent"),
        ("block_headers", 2, "c", "", "a", 1, "no_parent_hash"),
        ("block_headers", 3, "d", "b", "c", 1, "fork"),
        ("block_headers", 3, "e", "e", "b", 2, "misplaced_parent"),
    ],
    ledger_blocks=[block(1), block(2, parent_hash="a")],
    block_headers=[
        ("a", 1),
        ("b", 2, "a"),
        ("c", 2, ""),
        ("d", 3, "b"),
        ("e", 3, "e"),
        ("f", 5, "x"),
    ]
    * 2,
)
example(
    "repeat_inflation_audit: repeats on both sides multiply",
    [("contracts", "2015-09", 6, 30, 1, 5), ("scams", "2015-09", 2, 10, 1, 5)],
    ledger_txns=[make_txn("a", "c", 5)] * 2,
    ledger_contracts=listed("c", "c", "c"),
    scam_listings=[("c", "1")],
)
example(
    "scam_address_match_audit: only spaces and A to Z are levelled",
    [("0xab", 1, 1, 2, 6)],
    ledger_txns=[
        make_txn("a", recipient, 2**n)
        for n, recipient in enumerate(["0xAb", "0xab", " 0xAB ", "0xab\t", "É"])
    ]
    * 2,
    scam_listings=[("0xAb", "1"), ("0xAb", "2"), ("é", "3")],
)
example(
    "line_validation_report: each rule reads its own numbers",
    [
        ("block_time", "a.csv", 0, 1, 1, 0),
        ("block_size", "a.csv", 0, 1, 0, 1),
        ("block_shape", "a.csv", 0, 1, 0, 1),
        ("txn_value", "a.csv", 1, 0, 0, 2),
        ("txn_time", "a.csv", 1, 0, 1, 1),
        ("txn_gas", "a.csv", 1, 0, 2, 0),
        ("scam_shape", "a.csv", 1, 1, 0, 0),
    ],
    block_lines=make_line_rows(
        ["", line(BLOCKS, size="5.", timestamp="1.0", transaction_count=1)]
    ),
    txn_lines=make_line_rows(
        [
            TRANSACTIONS.header,
            *(line(TRANSACTIONS, value=".5", block_timestamp=t) for t in (0, -1)),
        ]
    ),
    scam_lines=make_line_rows([SCAMS.header, 'a,1,"x,y",Up']),
)
example(
    "recover_quoted_contracts: not if a plain line has the address",
    [("c", 3, 2, 10)],
    contract_lines=make_line_rows(
        [
            'c,0x,"a,b",,,1',
            'c,0x,"a,b,c",,,1',
            'd,0x,"a,b",,,1',
            "d,0x,a,,,1",
            'e,0x,"a,b",,1',
        ]
    ),
    txn_lines=make_line_rows(
        line(TRANSACTIONS, to_address="c", value=value) for value in (5, 5, "nan")
    ),
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Return a future for each selected example. They run concurrently because planning dominates small queries."""

    def run_example(title, ledger_dir):
        query_name, expected_rows, tables = EXAMPLES[title]
        assert_rows(
            discover_queries()[query_name](spark, write_ledger(ledger_dir, **tables)),
            expected_rows,
        )

    titles = [
        item.callspec.params["title"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            title: pool.submit(run_example, title, tmp_path_factory.mktemp("ledger"))
            for title in titles
        }


@pytest.mark.parametrize("title", EXAMPLES)
def test_query_returns_expected_rows(outcomes, title):
    outcomes[title].result()
