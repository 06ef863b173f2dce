"""Where jobs write: per-run tables under the session's checkpoint folder,
account-hashed layouts, and input-keyed folders for idempotent appends."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow import __version__
from folioflow.session import stable_path, work_path, write_table

def _account_layout(df: DataFrame, buckets: int | None, order: list[str] | None) -> DataFrame:
    """Rows with their account bucket, range-partitioned on (bucket, account,
    order keys): the sampled ranges split a hot account over many writer tasks
    (and files), while each task covers only one or a few buckets."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or n
    keys = ["acct_bucket", "acct_num", *(order or [])]
    return (df.withColumn("acct_buckets", F.lit(buckets))
            .withColumn("acct_bucket", _bucket(F.col("acct_num")))
            .repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys))


def _bucket(account: Column) -> Column:
    return F.pmod(F.xxhash64(account), F.col("acct_buckets")).cast("int")


def write_by_account(df: DataFrame, name: str, buckets: int | None = None,
                     order: list[str] | None = None) -> DataFrame:
    """Write ``df`` partitioned by account: rows go to ``buckets`` folders by a
    hash of acct_num (default: the session's shuffle partitions, which are sized
    to the data) and are sorted by account inside each file, so a reader of one
    account touches one folder and skips row groups by min/max; the folder count
    does not grow with the number of accounts, and a hot account is spread over
    several files."""
    spark = df.sparkSession
    path = work_path(spark, name)
    laid = _account_layout(df, buckets, order)
    laid.write.mode("errorifexists").partitionBy("acct_buckets", "acct_bucket").parquet(path)
    schema = laid.schema
    return spark.read.schema(schema).parquet(path).select(*df.columns)


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of the package source, so tables written by other code are never reused."""
    h = hashlib.sha1(__version__.encode())
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for dirpath, _, files in sorted(os.walk(pkg)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:16]


def dataset_key(root: str) -> str:
    """Folder key of an input folder."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, root: str, tables: list[str]) -> str:
    """Key of the current files of some input tables (paths, sizes, times) and of the code that derives
    tables from them."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [dataset_key(root), code_version()]
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{t}:missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def keyed_path(spark: SparkSession, name: str, root: str) -> str:
    """Folder of a table maintained across runs and releases for one input folder."""
    return f"{stable_path(spark, name)}/{dataset_key(root)}"


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was committed; files of a stopped write don't count."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def finished_runs(spark: SparkSession, base: str, last: str) -> list[str]:
    """Run folders under ``base`` in which the table written last is complete."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [str(st.getPath()) for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(run for run in runs if has_data(spark, f"{run}/{last}"))


__all__ = ["write_by_account", "write_table", "keyed_path", "has_data", "finished_runs", "work_path"]


def shared_table(spark: SparkSession, name: str, root: str, inputs: list[str], build, params: str = "",
                 by_account: bool = False, order: list[str] | None = None,
                 account: int | list[int] | None = None) -> DataFrame:
    """A derived table kept once per version of its input tables.

    The first job that needs it builds and writes it to a private folder, then
    renames that folder into place (atomic on HDFS-like stores); a job that loses
    the race reads the winner's table.  Later jobs on the same inputs read it.
    With ``account``, only the folders that hold this account, or these accounts,
    are read (tables written ``by_account``).
    """
    key = input_fingerprint(spark, root, inputs)
    path = f"{stable_path(spark, name)}/{key}{('/' + params) if params else ''}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        df = build()
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        if by_account:
            _account_layout(df, None, order).write.partitionBy("acct_buckets", "acct_bucket").parquet(tmp)
        else:
            df.write.parquet(tmp)
        fs.mkdirs(target.getParent())
        tmp_path = jvm.org.apache.hadoop.fs.Path(tmp)
        if fs.exists(target):
            # another job published first; renaming onto an existing folder would
            # nest this copy inside it, so drop the copy this job just wrote
            fs.delete(tmp_path, True)
        elif not fs.rename(tmp_path, target) and not fs.exists(target):
            raise RuntimeError(f"could not publish {path}")
    # Parquet keeps the column types; only the bucket folder columns are inferred
    out = spark.read.parquet(path)
    if account is not None:
        own = F.lit(False)
        for number in [account] if isinstance(account, int) else account:
            number = F.lit(number).cast("long")
            own = own | ((F.col("acct_num") == number) & (F.col("acct_bucket") == _bucket(number)))
        out = out.where(own)
    return out.drop("acct_buckets", "acct_bucket")
