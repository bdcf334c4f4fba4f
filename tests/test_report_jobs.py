"""Tests for the report jobs, using small text exports and hand-computed results. The malformed lines are synthetic."""

import json
import os
from pathlib import Path

import pytest

from chaintally.cli import main
from chaintally.plans import jobs, queries
from chaintally.plans.report_run import describe_results, run_reports
from chaintally.sources.exports import Exports
from chaintally.sources.layouts import BLOCKS, CONTRACTS, TRANSACTIONS
from tests.comparison import collect_rows

BLOCK_LINES = [
    BLOCKS.header,
    ",,,,0xaa,0xbbbbbb,0xcc,0xdd,0xee,0x01,,,500,,,,0,0,",
    ",,,,0xaa,0xbbbb,0xcc,0xdd,0xee,0x02,,,700,,,,1441065599,3,",
    ",,,,0xaa,,0x,0xdd,0xee,0x01,,,200,,,,1441065600,5,",
    ",,,,0xaa,0xbbbb,0xcc,0xdd,f,0x03,,,bad,,,,1441065601,2,",
    ",,,,0xaa,0xbbbb,0xcc,0xdd,0xee,0x03,,,100,,,,1441065602.5,9,",
    ",,,,0xaa,0xbbbb",
]
TRANSACTION_LINES = [
    TRANSACTIONS.header,
    ",,,,,,0xa,100,21000,10,,1441065599,,,",
    ",,,,,,0xa,300,63000,30,,1441065600,,,",
    ",,,,,,0xb,250,30000,21,,1441065600.5,,,",
    ",,,,,,0xc,20000000000000000001,21000,10,,1443657600,,,",
    ",,,,,,,50,21000,10,,1441065599,,,",
    ",,,,,,0xa,40,bad,10,,1441065599,,,",
    ",,,,,,0xa,7,21000,10,,bad,,,",
    ",,,,,,0xA,2,21000,10,,1441065599,,,",
    ",,,,,,0xa,999,21000,10,,1441065599,,,,",
]
CONTRACT_LINES = [CONTRACTS.header, "0xa,,,,,", "0xb,,,,,", "0xb,,,,,", '0xc,,"p,q",,,']
SCAM_REPORTS = {
    "k1": {
        "id": 1,
        "addresses": ["0xa", "0xb"],
        "category": "Phishing",
        "status": "Offline",
    },
    "k2": {"id": 2, "addresses": ["0xa"], "category": "Scamming", "status": "Active"},
    "k3": {"id": 3, "addresses": [], "category": "Fake ICO", "status": "Offline"},
}

EXPECTED = {
    "monthly_transaction_count": [["1970-01", 0], ["2015-08", 3], ["2015-09", 7]],
    "monthly_avg_value": [["2015-08", 48.0], ["2015-09", 275.0], ["2015-10", 2e19]],
    "top_contracts_by_value": [["0xb", 500], ["0xa", 447]],
    "top_miners_by_size": [["0x01", 700], ["0x02", 700], ["0x03", 100]],
    "block_overhead_bits": [["Key", 212]],
    "contract_monthly_avg_gas_price": [["2015-08", 10.0], ["2015-09", 24.0]],
    "contract_monthly_gas": [["2015-08", 21000], ["2015-09", 123000]],
    "contract_monthly_value": [["2015-09", 800], ["2015-08", 100]],
    "contract_avg_gas": [["key", 36000.0]],
    "top_contracts_avg_gas": [["0xb", [500, 30000.0]], ["0xa", [400, 42000.0]]],
    "scam_value_by_category": [["Phishing", 690], ["Scamming", 440]],
    "scam_value_by_category_month": [
        [["Phishing", "2015-08"], 140],
        [["Phishing", "2015-09"], 550],
        [["Scamming", "2015-08"], 140],
        [["Scamming", "2015-09"], 300],
    ],
    "scam_value_by_category_status_month": [
        [["Phishing", "Offline", "2015-08"], 140],
        [["Phishing", "Offline", "2015-09"], 550],
        [["Scamming", "Active", "2015-08"], 140],
        [["Scamming", "Active", "2015-09"], 300],
    ],
    "scam_value_by_category_status": [
        [["Phishing", "Offline"], 690],
        [["Scamming", "Active"], 440],
    ],
    "top_scam_by_value": [["1", 690]],
    "scam_monthly_value": [["2015-08", 280], ["2015-09", 850]],
}


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    """Return a directory with the three ledger text exports and the scam CSV generated by ``convert-scams``."""
    exports = {
        "blocks": BLOCK_LINES,
        "transactions": TRANSACTION_LINES,
        "contracts": CONTRACT_LINES,
    }
    for name, lines in exports.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "scams.json").write_text(json.dumps({"result": SCAM_REPORTS}, indent=1))
    main(
        [
            "convert-scams",
            "--input",
            str(tmp_path / "scams.json"),
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    return tmp_path


@pytest.fixture
def saves(monkeypatch):
    """Record saved result names in ``done`` and raise ``InterruptedError`` for any result in ``failing``."""

    class SaveTracker:
        done, failing = [], set()

    def save_or_fail(report, location, layout, original=jobs.save_pairs):
        if Path(location).stem in SaveTracker.failing:
            raise InterruptedError
        original(report, location, layout)
        SaveTracker.done.append(Path(location).stem)

    monkeypatch.setattr(jobs, "save_pairs", save_or_fail)
    return SaveTracker


def read_saved_results(output_dir: Path) -> dict:
    return {
        path.stem: json.loads(path.read_text()) for path in output_dir.glob("*.json")
    }


@pytest.mark.parametrize("job", jobs.JOBS)
def test_each_job_saves_its_results(spark, folder, job):
    main(
        [
            "reports",
            "--jobs",
            job,
            "--input",
            str(folder),
            "--output",
            str(folder / "out"),
        ],
        spark,
    )
    assert read_saved_results(folder / "out") == {
        name: EXPECTED[name] for name in jobs.JOBS[job].results
    }


def test_full_run_saves_all_results_using_paths_from_env_vars(
    spark, folder, monkeypatch
):
    monkeypatch.setenv("CHAINTALLY_INPUT", str(folder))
    monkeypatch.setenv("CHAINTALLY_OUTPUT", str(folder / "out"))
    main(["reports"], spark)
    assert read_saved_results(folder / "out") == EXPECTED
    summary_df = describe_results(
        spark, str(folder / "out"), ["top_contracts_avg_gas", "contract_avg_gas"]
    )
    assert collect_rows(summary_df) == [
        ("top_contracts_avg_gas", 2, 900.0),
        ("contract_avg_gas", 1, 36000.0),
    ]


def test_reports_use_s3_buckets_from_env_vars(spark, folder, monkeypatch):
    # Simulate the object store: Hadoop's mount table maps both buckets to the local directory.
    env_vars = {
        "S3_ENDPOINT_URL": "store.invalid",
        "DATA_REPOSITORY_BUCKET": "shared",
        "BUCKET_NAME": "team",
    }
    mount_conf = {
        "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        "fs.viewfs.mounttable.shared.linkFallback": folder.as_uri(),
        "fs.viewfs.mounttable.team.linkFallback": folder.as_uri(),
        "mapreduce.outputcommitter.factory.scheme.s3a": (
            "org.apache.hadoop.mapreduce.lib.output.FileOutputCommitterFactory"
        ),
    }
    session = spark.newSession()
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)
    for name, value in mount_conf.items():
        session.conf.set(name, value)

    main(["reports", "--jobs", "scam_value"], session)
    assert read_saved_results(folder / "reports") == {
        name: EXPECTED[name] for name in jobs.JOBS["scam_value"].results
    }
    assert queries.object_store_access(session, "unused").count() == len(EXPECTED)
    assert read_saved_results(folder / "reports") == EXPECTED


def test_block_overhead_reports_header_bits_separately(spark, folder):
    inputs = jobs.JobInputs(spark, Exports.in_folder(spark, str(folder)))
    overhead_df = jobs.JOBS["block_overhead"].compute(inputs)["block_overhead_bits"]
    assert collect_rows(overhead_df.select("total_bits", "header_bits")) == [(212, 204)]


def test_resumed_run_skips_completed_results(spark, folder, saves):
    args = spark, Exports.in_folder(spark, str(folder)), str(folder / "out")
    saves.failing = {"contract_avg_gas"}
    with pytest.raises(InterruptedError):
        run_reports(*args)
    assert read_saved_results(folder / "out").items() < EXPECTED.items()

    saves.failing = set()
    run_reports(*args)
    assert read_saved_results(folder / "out") == EXPECTED
    assert sorted(saves.done) == sorted(EXPECTED)


def test_new_run_starts_after_completion_or_input_change(spark, folder, saves):
    args = (
        spark,
        Exports.in_folder(spark, str(folder)),
        str(folder / "out"),
        ["top_miners", "block_overhead"],
    )
    run_reports(*args)
    saves.failing = {"block_overhead_bits"}
    with pytest.raises(InterruptedError):
        run_reports(*args)

    saves.failing = set()
    (folder / "blocks.csv").write_text(BLOCK_LINES[1])
    run_reports(*args)
    assert saves.done.count("top_miners_by_size") == 3
    assert read_saved_results(folder / "out") == {
        "top_miners_by_size": [["0x01", 500]],
        "block_overhead_bits": [["Key", 56]],
    }


def test_input_file_mtime_change_restarts_interrupted_run(spark, folder, saves):
    (folder / "parts").mkdir()
    part_file = (folder / "blocks.csv").rename(folder / "parts" / "1.csv")
    exports = Exports(
        blocks=str(folder / "parts"), transactions=str(folder / "transactions.csv")
    )
    args = spark, exports, str(folder / "out"), ["monthly_activity"]
    saves.failing = {"monthly_avg_value"}
    with pytest.raises(InterruptedError):
        run_reports(*args)

    saves.failing = set()
    os.utime(part_file, (10**9, 10**9))
    run_reports(*args)
    assert len(list(folder.glob("out/_runs/*"))) == 2
