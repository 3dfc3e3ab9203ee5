"""Tables of a run: inputs by name, and intermediates saved where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsift.plans.inputs import new_run_folder, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


class Workspace:
    """A fresh folder under the session's shared checkpoint folder for one run's intermediates.

    A saved table cuts lineage: a lost executor makes later steps reread files,
    not recompute the steps before.  ``drop`` removes a table that this run
    saved and no longer reads.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        path = f"{self.folder}/table-{self._saved}"
        self._saved += 1
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.saved_at = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save`."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table.saved_at)
            path.getFileSystem(conf).delete(path, True)
