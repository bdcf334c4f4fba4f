"""Tests for reading exports and feeds. The corrupt lines and documents are synthetic."""

import gzip
import json

import pytest

from chaintally.sources.exports import (
    HEADER,
    MALFORMED,
    WELL_FORMED,
    Exports,
    list_file_names,
    inspect_lines,
    parse_lines,
    read_lines,
)
from chaintally.sources.feeds import (
    flatten_reports,
    parse_feeds,
    read_feeds,
    unreadable,
)
from chaintally.sources.layouts import SCAMS, TRANSACTIONS
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import at, make_line_rows, feed, make_df, line


def test_lines_split_on_every_comma_without_trimming_or_unquoting(spark):
    raw_lines = [
        "a,1,x,y",
        SCAMS.header,
        ' b ,,"q",',
        'c,2,"x,y",z',
        "",
        "a,1,x",
        SCAMS.header.lower(),
    ]
    inspected_df = inspect_lines(
        make_df(spark, "scam_lines", make_line_rows(raw_lines)), SCAMS
    ).orderBy("line_id")
    assert collect_rows(inspected_df.select("shape", *SCAMS.fields)) == [
        (WELL_FORMED, "a", "1", "x", "y"),
        (HEADER, None, None, None, None),
        (WELL_FORMED, " b ", "", '"q"', ""),
        (MALFORMED, None, None, None, None),
        (MALFORMED, None, None, None, None),
        (MALFORMED, None, None, None, None),
        (WELL_FORMED, "address", "id", "cat", "status"),
    ]


def test_invalid_number_parses_as_null_without_dropping_row(spark):
    lines_df = make_df(
        spark,
        "txn_lines",
        make_line_rows([line(TRANSACTIONS, value="1e18", gas="nan")]),
    )
    assert collect_rows(
        parse_lines(lines_df, TRANSACTIONS, "to_address", "value", "gas")
    ) == [("", 10**18, None)]


def test_line_ids_are_unique_and_increase_within_each_file(spark, tmp_path):
    contents = {
        "a.csv": [f"a{i}" for i in range(700)],
        "b.csv.gz": ["b", "", "é"],
        "c.csv": ["c", "d"],
    }
    (tmp_path / "a.csv").write_text("\n".join(contents["a.csv"]))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("b\n\né\n".encode()))
    (tmp_path / "c.csv").write_bytes(b"c\r\nd\r\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    lines = read_lines(session, str(tmp_path)).collect()

    assert len({row.line_id for row in lines}) == len(lines)
    paths = {name: f"file:{tmp_path / name}" for name in contents}
    assert {
        name: [row.line for row in sorted(lines) if row.file_name == paths[name]]
        for name in contents
    } == contents
    assert_rows(
        list_file_names(session, str(tmp_path)), [(path,) for path in paths.values()]
    )


def test_exports_prefer_parquet_line_tables_over_text_files(spark, tmp_path):
    (tmp_path / "txn_lines.parquet").touch()
    exports = Exports.in_folder(spark, str(tmp_path))
    assert (exports.transactions, exports.blocks) == (
        f"{tmp_path}/txn_lines.parquet",
        f"{tmp_path}/blocks.csv",
    )
    with pytest.raises(ValueError, match="scams export"):
        Exports().location("scams")


def test_reports_flatten_to_one_row_per_address(spark):
    record = {"id": 7, "addresses": ["0xa", "0xa", None], "category": 'é"'}
    feeds = [
        feed(
            1,
            0,
            record,
            record,
            {"id": "8", "addresses": []},
            {"id": 9},
            None,
            {"addresses": ["0xb"]},
        )
    ]
    assert_rows(
        flatten_reports(parse_feeds(make_df(spark, "scam_feeds", feeds))),
        [(1, "0xa", "7", 'é"', None)] * 4
        + [(1, None, "7", 'é"', None)] * 2
        + [(1, "0xb", None, None, None)],
    )


def test_malformed_feeds_produce_no_rows_and_are_reported(spark):
    valid_body = feed(0, 0, {"id": 1, "addresses": ["0xa"]})["body"]
    errors_by_body = {
        None: "no_body",
        valid_body + "}": "invalid_json",
        valid_body + valid_body: "invalid_json",
        valid_body + '],"x":[1': "invalid_json",
        valid_body + f'],"documents":[{valid_body}': "invalid_json",
        valid_body + '],"seal":1}': "invalid_json",
        valid_body + ', "more": 1': "invalid_json",
        valid_body.replace('"', "'"): "invalid_json",
        valid_body.replace("true", "NaN"): "invalid_json",
        valid_body.replace('"id": 1', '"id" 1'): "invalid_json",
        **{valid_body[:length]: "invalid_json" for length in range(len(valid_body))},
        f"[{valid_body}]": "no_result",
        '{"success": false}': "no_result",
        '{"result": []}': "no_result",
    }
    parsed_df = parse_feeds(
        make_df(
            spark,
            "scam_feeds",
            [(n, at(0), body) for n, body in enumerate(errors_by_body)],
        )
    )
    assert flatten_reports(parsed_df).isEmpty()
    assert_rows(
        unreadable(parsed_df).select("feed_id", "problem"),
        enumerate(errors_by_body.values()),
    )


def test_each_json_file_is_read_as_one_feed(spark, tmp_path):
    for scam_id in (1, 2):
        document = {"result": {"k": {"id": scam_id, "addresses": ["0xa"]}}}
        (tmp_path / f"{scam_id}.json").write_text(json.dumps(document, indent=2) + "\n")
    reports = flatten_reports(parse_feeds(read_feeds(spark, str(tmp_path)))).collect()
    assert sorted(row.id for row in reports) == ["1", "2"]
    assert len({row.feed_id for row in reports}) == 2
