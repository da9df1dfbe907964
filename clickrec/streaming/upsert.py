"""A keyed table updated in place by replacing rows, with one committed version per batch.

Without a table format that has MERGE, an upsert is an anti join (drop the keys being replaced)
plus a union (add their new rows), written as a new version. Versions are numbered by the
streaming batch id, and a version counts only once its commit marker exists. Replaying a batch
after a failure therefore either finds the version committed and skips it, or rewrites the same
rows; rows carry full current values, never increments, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    """Versions live in ``<root>/v=<id>/<part>``; ``<root>/v=<id>/_COMMITTED`` marks them done."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def committed_versions(self) -> list[int]:
        fs, root, jvm = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), COMMIT_MARKER)):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        fs, _, jvm = _fs(self.spark, self.root)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self._version_path(version), COMMIT_MARKER))

    def read(self, part: str = "table", version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self._version_path(v)}/{part}")

    def commit(self, version: int, parts: dict[str, DataFrame]) -> None:
        """Write every part of ``version``, then its commit marker (the atomic step)."""
        base = self._version_path(version)
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        fs, _, jvm = _fs(self.spark, base)
        fs.create(jvm.org.apache.hadoop.fs.Path(base, COMMIT_MARKER), True).close()

    def upsert(self, rows: DataFrame, version: int, keys: list[str]) -> bool:
        """Replace the rows of ``keys`` present in ``rows``; False when ``version`` was already applied."""
        if self.is_committed(version):
            return False
        prev_v = self.latest(before=version)
        if prev_v is None:
            merged = rows
        else:
            prev = self.read(version=prev_v)
            merged = prev.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
        self.commit(version, {"table": merged})
        return True
