"""A folder of versioned Parquet tables with atomic replacement.

Each write of a table goes to a new version folder
``<root>/<table>/v<NNNNNN>-<id>``; Spark's commit protocol writes ``_SUCCESS``
only when every task has committed, and readers take the highest committed
version. Replacing a table is therefore atomic for readers: they see the old
version or the new one, never a partial write. A failed or lost writer leaves
an uncommitted folder that readers ignore and that the next write skips over.
Old versions are kept (time travel and rollback); nothing here deletes data.

Large keyed tables can be stored in buckets (``write_buckets``): a version then
holds only the bucket folders that changed, and its manifest names, for every
bucket, the folder holding it (in this version or an earlier one). A load that
touches few buckets rewrites only those, and readers of a few buckets
(``read_buckets``) open only their folders.

The folder can be any Hadoop file system path the cluster shares.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
MANIFEST = "_manifest.json"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop API of the session, works on any cluster FS)
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        fs, p = self._fs_path(f"{path}/{SUCCESS}")
        return bool(fs.exists(p))

    # -- public API
    def versions(self, table: str) -> list[str]:
        """Committed version folders of ``table``, oldest first."""
        base = f"{self.root}/{table}"
        return [v for v in self._children(base) if v.startswith("v") and self._committed(f"{base}/{v}")]

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def current_path(self, table: str) -> str | None:
        v = self.versions(table)
        return f"{self.root}/{table}/{v[-1]}" if v else None

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _manifest(self, version_path: str) -> dict | None:
        """The version's manifest: {"schema": ..., "parts": [[bucket, path], ...]}.
        Metadata only (one entry per bucket), read through the file system API."""
        fs, p = self._fs_path(f"{version_path}/{MANIFEST}")
        if not fs.exists(p):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_manifest(self, version_path: str, manifest: dict) -> None:
        fs, p = self._fs_path(f"{version_path}/{MANIFEST}")
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(manifest).encode("utf-8")))
        finally:
            out.close()

    def is_bucketed(self, table: str) -> bool:
        path = self.current_path(table)
        return path is not None and self._exists(f"{path}/{MANIFEST}")

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {table!r} under {self.root}")
        manifest = self._manifest(path)
        if manifest is None:
            return self.spark.read.parquet(path)
        return self._read_manifest(manifest, None)

    def read_buckets(self, table: str, buckets: list[int]) -> DataFrame:
        """The rows of the given buckets of a bucketed table (only their folders are read)."""
        manifest = self._manifest(self.current_path(table))
        return self._read_manifest(manifest, set(buckets))

    def _read_manifest(self, manifest: dict, buckets: set | None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = sorted(path for bucket, path in manifest["parts"] if buckets is None or bucket in buckets)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _new_version(self, table: str) -> str:
        base = f"{self.root}/{table}"
        existing = [v for v in self._children(base) if v.startswith("v")]
        seq = max((int(v[1:7]) for v in existing if v[1:7].isdigit()), default=0) + 1
        return f"{base}/v{seq:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``table``; returns its folder."""
        path = self._new_version(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_buckets(self, table: str, df: DataFrame, bucket_col: str, replaced: list[int]) -> str:
        """New version of a bucketed table: ``df`` holds all rows of the ``replaced``
        buckets (column ``bucket_col``); other buckets keep their earlier folders."""
        path = self._new_version(table)
        previous = self.current_path(table)
        old = (self._manifest(previous) or {"parts": []}) if previous else {"parts": []}
        schema = json.loads(df.drop(bucket_col).schema.json())
        # balanced by size: a large bucket is written by several tasks, small ones share a task
        df.hint("rebalance", bucket_col).write.mode("errorifexists").partitionBy(bucket_col).parquet(f"{path}/data")
        gone = set(replaced)
        parts = [[b, p] for b, p in old["parts"] if b not in gone]
        prefix = f"{bucket_col}="
        for child in self._children(f"{path}/data"):
            if child.startswith(prefix):
                parts.append([int(child[len(prefix):]), f"{path}/data/{child}"])
        self._write_manifest(path, {"schema": schema, "parts": sorted(parts)})
        fs, p = self._fs_path(f"{path}/{SUCCESS}")
        fs.create(p, False).close()
        return path
