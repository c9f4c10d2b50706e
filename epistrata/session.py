"""Spark session helpers: building a session, the shared scratch folder and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.names import quote

# Lookups up to this many rows are broadcast; larger ones take a shuffle join instead.
BROADCAST_MAX_ROWS = 200_000
# A task sorts about this many wide rows in memory; more would spill.
PART_ROWS = 250_000


def build_session(app_name: str = "epistrata", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library relies on (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store). Only a local
    session without it gets a fresh folder of its own under the system temp folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="epistrata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/epistrata/{label}-{uuid.uuid4().hex[:12]}"


def parts_for(spark: SparkSession, rows: int) -> int:
    """Shuffle partitions for ``rows`` wide rows: the session's number, doubled until a part can be sorted in memory.

    Doubling keeps the parts of one number inside those of another, so few tasks write to a bucket.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while rows > parts * PART_ROWS:
        parts *= 2
    return parts


def brought_together(df: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
    """``df`` with all rows of a ``key`` in one part; ``n_rows`` is their number, if known, and decides how many parts there are."""
    n_rows = df.count() if n_rows is None else n_rows
    # Without a number Spark puts parts together by their compressed size, which may be too many rows to sort in memory.
    return df.repartition(*([parts_for(df.sparkSession, n_rows)] if n_rows > PART_ROWS else []), F.col(quote(key)))


def stored_by_key(df: DataFrame, key: str, label: str, parts: int) -> DataFrame:
    """``df`` written to the shared scratch folder in ``parts`` buckets of ``key``, and read again.

    Joins and aggregates on the key then need no shuffle of it. Its name in the catalog, which Spark
    wants for buckets, is given up again at once.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    name = "stored_" + uuid.uuid4().hex
    df.write.bucketBy(parts, key).option("compression", "zstd").option("path", path).format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")                             # the files are its own and stay
    return stored


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count is one cheap job over a lookup table. Beyond the bound the frame is
    returned as is and Spark plans a shuffle join (or AQE converts it at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def file_stamps(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of every file under ``path``: it changes when the data do."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a table was written to its end."""
    return "_SUCCESS" in {path.rsplit("/", 1)[-1] for path, _, _ in _files_of(spark, folder)}


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Say that all tables of a version folder are written."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}/complete")


def newest_complete(spark: SparkSession, versions: str) -> str:
    """The newest version folder that was marked complete; a stop while writing leaves the one before."""
    for name in reversed(list_subdirs(spark, versions)):
        if is_written(spark, f"{versions}/{name}/complete"):
            return f"{versions}/{name}"
    raise FileNotFoundError(f"no complete version under {versions}")


def _files_of(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    parent, _, name = folder.rpartition("/")
    return file_stamps(spark, folder) if name in list_subdirs(spark, parent) else ()
