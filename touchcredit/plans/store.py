"""Stored layers: staged tables, sessions and the mart, written as Parquet.

Layers live under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or a folder the caller passes), in one namespace per
source dataset:

    <root>/touchcredit/<dataset>/<layer>/v=<version>/

Every write goes to a new version folder, and readers take the newest
complete one (a ``_SUCCESS`` marker), so publishing a layer replaces the
earlier output for every reader without deleting anything, and a write that
dies half-way is never read. Each written layer is also registered as a
temporary view under its name, so SQL can query it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for stored layers"
        )
    return root.rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """A folder name for one source dataset: readable tail plus a hash."""
    clean = tables_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", clean.rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def new_version() -> str:
    """Sortable, unique version name: UTC time to the microsecond, then a random tag."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists (files are never rewritten)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of change of the files under ``path``, as a short text.

    It changes whenever a file is added, removed or written anew. No file is read.
    """
    meta = F.col("_metadata")
    name = F.xxhash64(meta["file_path"], meta["file_size"], meta["file_modification_time"]).cast("decimal(38,0)")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).agg(F.count("*"), F.sum(name)).first()
    return f"{files[0]}-{files[1]}"


class LayerStore:
    """Versioned Parquet layers of one source dataset."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = spark
        self.base = f"{(root or shared_root(spark)).rstrip('/')}/touchcredit/{dataset_key(tables_dir)}"

    def layer_dir(self, layer: str) -> str:
        return f"{self.base}/{layer}"

    def versions(self, layer: str) -> list[str]:
        """Complete versions of a layer, oldest first."""
        d = self.layer_dir(layer)
        return [
            v
            for v in list_dirs(self.spark, d)
            if v.startswith("v=") and exists(self.spark, f"{d}/{v}/_SUCCESS")
        ]

    def write(
        self, df: DataFrame, layer: str, partition_by: list[str] | None = None, source: str | None = None
    ) -> DataFrame:
        """Write ``df`` as the newest version of ``layer``; return it read back.

        ``source`` is the fingerprint of what ``df`` was computed from; see ``is_current``.
        """
        path = f"{self.layer_dir(layer)}/v={new_version()}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if source is not None:
            write_text(self.spark, f"{path}/_source-{source}", source)
        out = self.spark.read.parquet(path)
        out.createOrReplaceTempView(layer)
        return out

    def is_current(self, layer: str, source: str) -> bool:
        """Whether the newest version of ``layer`` was computed from this very source."""
        versions = self.versions(layer)
        return bool(versions) and exists(self.spark, f"{self.layer_dir(layer)}/{versions[-1]}/_source-{source}")

    def read(self, layer: str) -> DataFrame:
        """The newest complete version of ``layer``, also registered as a view."""
        versions = self.versions(layer)
        if not versions:
            raise FileNotFoundError(f"no stored version of layer {layer!r} under {self.base}")
        out = self.spark.read.parquet(f"{self.layer_dir(layer)}/{versions[-1]}")
        out.createOrReplaceTempView(layer)
        return out
