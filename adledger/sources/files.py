"""Writers and readers for the job's outputs: CSV exports and Parquet snapshots.

Outputs land in folders a caller names. When a caller names none, they go
under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at storage every executor can reach.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Encodings the JVM only offers for CSV once legacy charsets are allowed.
_LEGACY_CHARSETS = {"GBK", "GB2312", "GB18030", "BIG5"}

# Writes ordinary Chinese text byte for byte as GBK does, and every other character too.
DEFAULT_ENCODING = "GB18030"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and default outputs.

    Taken from the session. A session on one machine that names none gets a
    temporary folder; on a cluster that is an error, as each executor would
    write to its own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    fallback = tempfile.mkdtemp(prefix="adledger-")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def hadoop_path(spark: SparkSession, path: str):
    """``path`` in Hadoop's terms, and the file system it is on."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def lasting_folder(spark: SparkSession, job: str, *named_after) -> str:
    """The output folder of ``job`` for these inputs and parameters, the same each time, so that a restart finds it."""
    name = hashlib.sha256(repr(named_after).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/adledger/{job}/{name}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/adledger/{job}/{uuid.uuid4().hex}"


def allow_charset(spark: SparkSession, encoding: str) -> None:
    """Let CSV reads of this session use ``encoding``; they are lazy, so it stays allowed."""
    if encoding.upper() in _LEGACY_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


@contextlib.contextmanager
def _charset_allowed(spark: SparkSession, encoding: str) -> Iterator[None]:
    """Allow ``encoding`` while a write runs, and leave the session as it was."""
    before = spark.conf.get("spark.sql.legacy.javaCharsets", None)
    allow_charset(spark, encoding)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset("spark.sql.legacy.javaCharsets")
        else:
            spark.conf.set("spark.sql.legacy.javaCharsets", before)


def write_csv(df: DataFrame, path: str, encoding: str = DEFAULT_ENCODING, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV with a header, replacing what ``path`` held.

    Text keeps its surrounding spaces, quotes and commas, so a read with
    :func:`read_csv` gives back the same cells; an empty text and a null
    share the empty cell, and read back as null. The write is parallel: the
    folder holds one part for each task, each with its header, in subfolders
    by the values of ``partition_by``.
    """
    with _charset_allowed(df.sparkSession, encoding):
        (
            df.write.mode("overwrite")
            .partitionBy(*partition_by)
            .option("header", True)
            .option("encoding", encoding)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Read a CSV written by :func:`write_csv` (or by hand, same layout) with a schema.

    Columns are bound by header name, not position: the file is read as text
    and each declared column is selected and cast by name.
    """
    allow_charset(spark, encoding)
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def whole_number(text: Column, dtype: T.DataType) -> Column:
    """Text as a whole number, which may carry a zero fraction, as spreadsheets write ids ('1001.0').

    The text goes through a decimal first; a real fraction fails the read.
    """
    exact = text.cast("decimal(38,6)")
    whole = exact.cast(dtype)
    return F.when(text.isNull(), F.lit(None).cast(dtype)).when(
        exact == whole, whole
    ).otherwise(F.raise_error(F.concat(F.lit("not a whole number: "), text)).cast(dtype))


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Cast CSV text to ``dtype``; text that does not fit fails the read."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return whole_number(text, dtype)
    return text.cast(dtype)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet snapshot, replacing a partial one left by a stopped run.

    With ``partition_by``, rows are first rebalanced on those columns: each
    output folder is written by few tasks, and adaptive execution splits a
    heavy folder into advisory-sized files instead of one huge task. Without
    it, every task would write a small file into every folder it touches.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _plain(path: str) -> str:
    """A path without the ways to write a local file system, for comparing."""
    return unquote(re.sub(r"^file:/*", "/", path)).rstrip("/")


def files_under(df: DataFrame, path: str) -> bool:
    """Whether ``df`` reads files at or below ``path``."""
    root = os.path.abspath(path) if "://" not in path and not path.startswith("file:") else path
    return any(f"{_plain(file)}/".startswith(f"{_plain(root)}/") for file in df.inputFiles())


def input_state(df: DataFrame) -> list[tuple]:
    """Path, size and time of each file that ``df`` reads; its plan if it reads none."""
    files = sorted(df.inputFiles())
    if not files:
        return [(df.semanticHash(),)]
    state = []
    for file in files:
        path, system = hadoop_path(df.sparkSession, df.sparkSession.sparkContext._jvm.java.net.URI(file))
        status = system.getFileStatus(path)
        state.append((file, status.getLen(), status.getModificationTime()))
    return state


def snapshot_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished snapshot (Spark's success marker is there)."""
    marker, files = hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return files.exists(marker)
