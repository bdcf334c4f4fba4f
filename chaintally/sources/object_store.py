"""Access to S3-compatible buckets through Hadoop's ``s3a://`` connector, which the cluster must provide."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from chaintally.sources.exports import Exports

# Environment variables that configure the object store.
ENDPOINT = "S3_ENDPOINT_URL"
PORT = "BUCKET_PORT"
ACCESS_KEY = "AWS_ACCESS_KEY_ID"
SECRET_KEY = "AWS_SECRET_ACCESS_KEY"
DATA_BUCKET = "DATA_REPOSITORY_BUCKET"
OWN_BUCKET = "BUCKET_NAME"
DATA_PREFIX = "CHAINTALLY_DATA_PREFIX"
USE_TLS = "CHAINTALLY_S3_TLS"


@dataclass(frozen=True)
class ObjectStore:
    """Settings for the shared, read-only bucket of ledger exports and the team's bucket for the scam list and results."""

    endpoint: str
    data_bucket: str
    own_bucket: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    data_prefix: str = ""
    use_tls: bool = True

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> ObjectStore | None:
        """Build the store from environment variables, or return None if no endpoint is set.

        If no keys are set, the connector uses its default credential provider chain. TLS is enabled by default.
        """
        if not environment.get(ENDPOINT):
            return None
        required = [DATA_BUCKET, OWN_BUCKET]
        if environment.get(ACCESS_KEY) or environment.get(SECRET_KEY):
            required += [ACCESS_KEY, SECRET_KEY]
        if missing := [name for name in required if not environment.get(name)]:
            raise ValueError(f"{ENDPOINT} is set, but not {', '.join(missing)}")
        host = environment[ENDPOINT].rstrip("/")
        return cls(
            endpoint=f"{host}:{environment[PORT]}" if environment.get(PORT) else host,
            data_bucket=environment[DATA_BUCKET],
            own_bucket=environment[OWN_BUCKET],
            access_key=environment.get(ACCESS_KEY),
            secret_key=environment.get(SECRET_KEY),
            data_prefix=environment.get(DATA_PREFIX, ""),
            use_tls=environment.get(USE_TLS, "true").lower()
            not in ("false", "no", "0"),
        )

    def hadoop_settings(self) -> dict[str, str]:
        """Return per-bucket S3A settings, so that other buckets used by the cluster are unaffected."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": "true",
            "connection.ssl.enabled": str(self.use_tls).lower(),
        }
        return {
            f"fs.s3a.bucket.{bucket}.{option}": value
            for bucket in (self.data_bucket, self.own_bucket)
            for option, value in options.items()
            if value
        }

    def connect(self, spark: SparkSession) -> None:
        """Configure a Spark session to access the two buckets."""
        for name, value in self.hadoop_settings().items():
            spark.conf.set(name, value)

    def exports(self) -> Exports:
        """Return the locations of the four exports in the two buckets."""
        data_root = f"s3a://{self.data_bucket}/{self.data_prefix.strip('/')}".rstrip(
            "/"
        )
        return Exports(
            blocks=f"{data_root}/blocks.csv",
            transactions=f"{data_root}/transactions.csv",
            contracts=f"{data_root}/contracts.csv",
            scams=f"s3a://{self.own_bucket}/scams.csv",
        )

    def output(self) -> str:
        """Return the output location for reports."""
        return f"s3a://{self.own_bucket}/reports"
