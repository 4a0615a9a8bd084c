"""Read corpus tables and define the holdout folds excluded from training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class Fold:
    """A holdout fold: documents whose id, as a string, has ``crc32(id) % modulus == remainder``."""

    modulus: int
    remainder: int

    @property
    def held_out(self) -> Column:
        """Whether a row's ``doc_id`` is in the fold. False for null ids."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


@dataclass(frozen=True)
class Corpus:
    """Reader for tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self.table("documents")

    def training_labels(self, label_col: str, fold: Fold) -> DataFrame:
        """Read ``doc_id`` and ``label_col`` (as ``label``) for labels outside the holdout fold."""
        labels = self.table("labels").where(~fold.held_out)
        return labels.select("doc_id", col(label_col).alias("label"))


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if there are fewer partitions than the default parallelism."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, "doc_id")
