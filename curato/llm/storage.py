"""Intermediate tables in the shared folder, so that a lost executor costs a
reread and not the work before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curato.session import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet under the shared folder and read back.

    The reread table has no lineage behind it and a known size, which Spark
    uses to choose its joins.
    """
    return Rounds(df.sparkSession, purpose).write(df)


class Rounds:
    """Tables of which each is computed from the one before, where only the latest is kept."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.path = spark, purpose, None

    def write(self, df: DataFrame) -> DataFrame:
        """`df` written and read back; the table that this object wrote before is removed."""
        path = new_workspace(self.spark, self.purpose)
        df.write.parquet(path)
        self.close()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Removes the table written last, which must not be read any more."""
        if self.path is not None:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
            old.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)
            self.path = None
