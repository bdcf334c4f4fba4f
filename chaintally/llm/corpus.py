"""Readers for the corpus tables and predicates for the train/holdout split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class Corpus:
    """A directory of ``<name>.parquet`` tables on any Hadoop-compatible file system."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table, with columns ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @property
    def benchmark(self) -> DataFrame:
        """The benchmark table, with columns ``item_id, text``."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """The conversations table, with columns ``conv_id, turn, role, text``."""
        return self._read("conversations")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table, with columns ``vec_id, embedding``."""
        return self._read("embeddings")

    def training_labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id, label`` from ``label_col`` of the ``labels`` table, excluding the holdout fold."""
        return (
            self._read("labels")
            .filter(~in_holdout_fold())
            .select("doc_id", col(label_col).alias("label"))
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder.rstrip('/')}/{table_name}.parquet"
        )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return the predicate ``crc32(doc_id as string) % num_folds == fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def in_holdout_fold() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out of classifier training."""
    return in_fold(0, 5)
