"""Tables written in buckets of one key, so that joining them on it moves no rows.

All tables of a set are cut into the same number of buckets by the same hash.
Aggregations by the key and joins on it then run bucket by bucket, without a
shuffle.  That pays where the same tables are joined again and again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.schemas import SCHEMAS
from forkcast.sources.tables import read_table

KEYED = ("business", "tips", "checkins")


class BucketedTables:
    """Bucketed copies of the tables that carry ``business_id``, in ``folder``.

    Reads like ``Tables``: ``BucketedTables(spark, folder, n).tips``.  The
    number of buckets has to be that with which the copies were written; about
    one for every 200 MB of the largest table keeps tasks small.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, key: str = "business_id"):
        self.spark, self.folder, self.buckets, self.key = spark, folder.rstrip("/"), buckets, key

    def write(self, data_dir: str, tables: tuple[str, ...] = KEYED) -> BucketedTables:
        """Copy tables of ``data_dir``.  Fails if the folder holds one of them already."""
        for name in tables:
            # Rows of one bucket come together first, so that it is one file and not one for each task.
            rows = read_table(self.spark, data_dir, name).repartition(self.buckets, self.key)
            catalogued = self._name(name)
            (rows.write.bucketBy(self.buckets, self.key).sortBy(self.key).format("parquet").mode("error")
             .option("path", f"{self.folder}/{name}").saveAsTable(catalogued))
        return self

    def _name(self, table: str) -> str:
        return f"{table}_{uuid.uuid4().hex}"

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        # The catalog of a session tells Spark about the buckets; the files are those written before.
        name, columns = self._name(table), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table])
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({self.key}) SORTED BY ({self.key}) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{table}'")
        return self.spark.table(name)
