"""Stored mart tables: partitioned Parquet under one root, maintained with Spark SQL writes.

Parquet has no MERGE or DELETE, so keyed maintenance is expressed as partition replacement:
``replace_partitions`` rewrites exactly the partitions of a date set, including dates whose new
content is empty (a static ``INSERT OVERWRITE ... PARTITION`` with no rows clears them), and
leaves every other partition untouched.  New rows are always staged to a separate location
first, so a table is never overwritten while it is being read.  One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets one of its own (a temp folder, which is
    the same machine in local mode); a cluster session must name a shared folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        d = tempfile.mkdtemp(prefix="lockdesk-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def fresh_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared work folder."""
    return os.path.join(work_dir(spark), "lockdesk", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and continue from it.

    Used for results that several later steps read: they are computed once, lineage is cut, and a
    lost executor does not force recomputing them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, most: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def only_keys(rows: DataFrame, keys: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """``rows`` of the given keys if these are few enough to broadcast, else all: for rows that are joined later anyway."""
    return rows.join(F.broadcast(keys), key, "left_semi") if keys.limit(most + 1).count() <= most else rows


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of the path (local, HDFS or object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has written and no longer reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _sql_type(dt) -> str:
    return dt.simpleString()


def _lit_sql(v) -> str:
    import datetime as _dt
    if isinstance(v, _dt.datetime):
        u = v.astimezone(_dt.timezone.utc) if v.tzinfo else v
        return f"TIMESTAMP'{u.strftime('%Y-%m-%d %H:%M:%S.%f')}+00:00'"
    if isinstance(v, _dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def _partition_key(v, is_ts: bool):
    """Comparable form of a partition value (timestamps as UTC epoch microseconds)."""
    import datetime as _dt
    if is_ts and isinstance(v, _dt.datetime):
        u = v if v.tzinfo else v.replace(tzinfo=_dt.timezone.utc)
        return int(u.timestamp()) * 1_000_000 + u.microsecond
    return v


class Store:
    """A set of partitioned Parquet tables under ``root``, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._tag = hashlib.sha1(root.encode()).hexdigest()[:10]

    def _fs_exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def table_name(self, name: str) -> str:
        return f"lockdesk_{self._tag}_{name}"

    def ensure(self, name: str, like: DataFrame, partition_by: list[str]) -> str:
        """Create (if needed) the catalog table over the table's folder and load its partitions."""
        t = self.table_name(name)
        if not self.spark.catalog.tableExists(t):
            cols = [f for f in like.schema.fields if f.name not in partition_by]
            parts = [like.schema[p] for p in partition_by]
            ddl = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in cols + parts)
            part = ", ".join(f"`{p}`" for p in partition_by)
            self.spark.sql(f"CREATE TABLE {t} ({ddl}) USING parquet PARTITIONED BY ({part}) "
                           f"LOCATION '{self.path(name)}'")
            if self._fs_exists(self.path(name)):
                self.spark.sql(f"ALTER TABLE {t} RECOVER PARTITIONS")
        return t

    def exists(self, name: str) -> bool:
        return self._fs_exists(self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        """The stored rows.  ``schema`` lets a table be read that has no file yet."""
        t = self.table_name(name)
        if self.spark.catalog.tableExists(t):
            self.spark.sql(f"REFRESH TABLE {t}")
            return self.spark.table(t)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(self.path(name))

    def stage(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Materialise new rows under a fresh staging folder and read them back."""
        p = os.path.join(self.root, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")
        w = df.write.mode("errorifexists")
        (w.partitionBy(*partition_by) if partition_by else w).parquet(p)
        # With its schema, as rows partitioned by a column leave no file if there are none.
        return self.spark.read.schema(df.schema).parquet(p).select(*df.columns)

    def replace_partitions(self, name: str, df: DataFrame, part: str, values: list) -> DataFrame:
        """Make partitions ``values`` of table ``name`` hold exactly ``df``'s rows for them.

        Rows of ``df`` outside ``values`` are ignored; other partitions are left as they are.
        Returns the staged rows.
        """
        # Staged without partitions: rows are dealt to these once, when the table is written.
        staged = self.stage(name, df.where(F.col(part).isin(*values)), [])
        t = self.ensure(name, staged, [part])
        cols = [c for c in staged.columns if c != part]
        is_ts = staged.schema[part].dataType.typeName() == "timestamp"
        key_col = F.unix_micros(F.col(part)) if is_ts else F.col(part)
        present = {r[0] for r in staged.select(key_col).distinct().collect()}
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        if present:
            # A file for each partition is open at once, so that a task need not sort its rows by partition.
            writers = "spark.sql.maxConcurrentOutputFileWriters"
            usual = self.spark.conf.get(writers)
            self.spark.conf.set(writers, min(len(present), 64) + 1)  # rows are sorted once so many are open
            try:
                staged.select(*cols, part).write.insertInto(t, overwrite=True)
            finally:
                self.spark.conf.set(writers, usual)
        empty = ", ".join(f"CAST(NULL AS {_sql_type(staged.schema[c].dataType)}) AS `{c}`" for c in cols)
        for v in values:
            if _partition_key(v, is_ts) not in present:
                # A static partition overwrite with no rows clears that partition only.
                self.spark.sql(f"INSERT OVERWRITE TABLE {t} PARTITION (`{part}` = {_lit_sql(v)}) "
                               f"SELECT {empty} WHERE false")
        self.spark.sql(f"REFRESH TABLE {t}")
        return staged

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace the whole table (staged first)."""
        staged = self.stage(name, df, partition_by)
        # Static: partitions that the new rows lack go as well.
        w = staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (w.partitionBy(*partition_by) if partition_by else w).parquet(self.path(name))
        t = self.table_name(name)
        if self.spark.catalog.tableExists(t):
            self.spark.sql(f"ALTER TABLE {t} RECOVER PARTITIONS")
            self.spark.sql(f"REFRESH TABLE {t}")

    def merge_insert_missing(self, name: str, source: DataFrame, keys: list[str]) -> None:
        """Insert-only merge: append the source rows whose keys the table does not hold yet.

        Seeding a dimension twice therefore adds nothing the second time.
        """
        rows = source.dropDuplicates(keys)
        if self.exists(name):
            rows = rows.join(self.read(name).select(*keys).distinct(), keys, "left_anti")
        self.append(name, self.stage(name, rows, []))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        t = self.table_name(name)
        if self.spark.catalog.tableExists(t):
            self.spark.sql(f"ALTER TABLE {t} RECOVER PARTITIONS")
            self.spark.sql(f"REFRESH TABLE {t}")
