"""Write to session catalog tables, which can be queried by name in SQL.

The catalog tracks partitions, so a query for one month prunes all others. It can be a metastore or the session's
in-memory catalog. Tables are external, so a new session can re-register their files with `open`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from reviewmill.functions.rows import row_fingerprint
from reviewmill.session import checkpoint, configured
from reviewmill.sources import paths
from reviewmill.sources.readers import SchemaError, select_declared_columns
from reviewmill.sources.writers import rebalance_for_write

_BUCKET_COUNTS = (8, 32, 128, 512, 2048, 8192, 32768)
_ROWS_PER_BUCKET = 4_000_000


def choose_bucket_count(row_count: int) -> int:
    """Choose a bucket count for `row_count` rows. The count increases in fourfold steps."""
    return next(
        (count for count in _BUCKET_COUNTS if row_count <= count * _ROWS_PER_BUCKET),
        _BUCKET_COUNTS[-1],
    )


@dataclass(frozen=True)
class NamedTable:
    """A table registered in the session catalog. Assumes a single writer at a time.

    If the table has a `fingerprint` column, it is computed on write for inputs that lack that column.
    """

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        table_dir: str,
        partition_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> "NamedTable":
        """Open the table if it exists, or create an external Parquet table in `table_dir`, retaining existing data.

        If `buckets` is set, a new table gets a `fingerprint` column and is bucketed by it, so joins on that column
        avoid shuffling the table. The bucket count of existing files takes precedence over `buckets`.
        """
        existing_dirs = paths.glob_paths(spark, f"{table_dir}/buckets-*")
        buckets = int(existing_dirs[0].rpartition("-")[2]) if existing_dirs else buckets
        table_schema, layout_ddl = schema.toNullable(), ""
        if partition_by:
            layout_ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
        if buckets:
            table_schema.add("fingerprint", "binary")
            layout_ddl += f" CLUSTERED BY (fingerprint) INTO {buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table_schema.toDDL()}) USING parquet{layout_ddl} LOCATION :path",
            {
                "name": name,
                "path": paths.qualify_path(spark, f"{table_dir}/buckets-{buckets}"),
            },
        )
        if existing_dirs and partition_by:
            # This also recovers partitions from a job that wrote its files but failed before updating the catalog.
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
        return cls(spark, name)

    def read(self) -> DataFrame:
        """Return a lazy DataFrame that reflects the table's contents at execution time."""
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written. Columns and types must match the table, in any order."""
        return self._insert(self._as_stored(df), overwrite=False)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table with `df` and return the number of rows written.

        `df` is checkpointed first, so it can read from this table, and a failure to compute it leaves the table intact.
        """
        df = self._as_stored(checkpoint(df))
        with configured(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "STATIC"}
        ):
            return self._insert(df, overwrite=True)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema, since Spark inserts by position, and rebalance it to avoid small files."""
        target_df = self.read()
        if "fingerprint" in target_df.columns and "fingerprint" not in df.columns:
            df = df.withColumn("fingerprint", row_fingerprint(df.schema))
        if extra_columns := set(df.columns) - set(target_df.columns):
            raise SchemaError(
                f"{self.name} has no column {', '.join(sorted(extra_columns))}"
            )
        df = select_declared_columns(df, target_df.schema, self.name)
        table_metadata = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        if bucket_counts := [
            int(value) for label, value, _ in table_metadata if label == "Num Buckets"
        ]:
            # A bucket can span several files, so a load far larger than the table was sized for still uses all cores.
            bucketed_df = df.withColumn(
                "_bucket",
                pmod(F.hash(*self._columns("isBucket")), lit(bucket_counts[0])),
            )
            return rebalance_for_write(
                bucketed_df, [*self._columns("isPartition"), "_bucket"]
            ).drop("_bucket")
        return rebalance_for_write(df, self._columns("isPartition"))

    def _columns(self, flag_name: str) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if getattr(column, flag_name)
        ]

    def _insert(self, df: DataFrame, overwrite: bool) -> int:
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.insertInto(
            self.name, overwrite
        )
        return observation.get["rows"]
