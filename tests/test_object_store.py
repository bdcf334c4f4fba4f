"""Test the configuration of S3-compatible buckets. The host and credentials are fake."""

import pytest

from chaintally.sources.object_store import ObjectStore

ENVIRONMENT = {
    "S3_ENDPOINT_URL": "store.invalid",
    "BUCKET_PORT": "9000",
    "AWS_ACCESS_KEY_ID": "made-up-key",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    "DATA_REPOSITORY_BUCKET": "shared",
    "BUCKET_NAME": "team",
}


def without(*names):
    return {name: value for name, value in ENVIRONMENT.items() if name not in names}


def test_connect_sets_endpoint_credentials_and_tls_for_both_buckets(spark):
    session = spark.newSession()
    ObjectStore.from_environment(ENVIRONMENT).connect(session)
    options = [
        "endpoint",
        "access.key",
        "secret.key",
        "path.style.access",
        "connection.ssl.enabled",
    ]
    for bucket in ("shared", "team"):
        values = [
            session.conf.get(f"fs.s3a.bucket.{bucket}.{option}") for option in options
        ]
        assert values == [
            "store.invalid:9000",
            "made-up-key",
            "made-up-secret",
            "true",
            "true",
        ]


def test_tls_can_be_disabled_explicitly():
    store = ObjectStore.from_environment({**ENVIRONMENT, "CHAINTALLY_S3_TLS": "false"})
    assert (
        store.hadoop_settings()["fs.s3a.bucket.team.connection.ssl.enabled"] == "false"
    )


def test_ledger_uses_shared_bucket_while_scams_and_output_use_team_bucket():
    store = ObjectStore.from_environment(
        {**ENVIRONMENT, "CHAINTALLY_DATA_PREFIX": "/exports/2019/"}
    )
    assert store.exports().transactions == "s3a://shared/exports/2019/transactions.csv"
    assert (store.exports().scams, store.output()) == (
        "s3a://team/scams.csv",
        "s3a://team/reports",
    )


def test_credentials_are_optional_and_omitted_from_repr():
    store_without_credentials = ObjectStore.from_environment(
        without("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY")
    )
    assert not any(
        name.endswith(".key") for name in store_without_credentials.hadoop_settings()
    )
    assert "made-up" not in repr(ObjectStore.from_environment(ENVIRONMENT))


def test_error_lists_missing_environment_variables():
    assert ObjectStore.from_environment(without("S3_ENDPOINT_URL")) is None
    with pytest.raises(ValueError, match="BUCKET_NAME, AWS_SECRET_ACCESS_KEY"):
        ObjectStore.from_environment(without("BUCKET_NAME", "AWS_SECRET_ACCESS_KEY"))
