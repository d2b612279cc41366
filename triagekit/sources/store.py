"""Versioned table store on any Hadoop file system.

Plain Parquet and CSV folders cannot be updated in place, so every change is
written as a new immutable version folder, and only then does the store's
pointer move to it. The pointer is an append-only log of small files under
``<root>/_pointer/``: creating a file is atomic on every Hadoop file system,
a version being read is never overwritten, and a crash before the pointer
moves leaves the previous version current.

Layout::

    <root>/versions/<version>/data        the table (Parquet or CSV)
    <root>/versions/<version>/meta.json   free-form metadata (batch id, encoder, ...)
    <root>/_pointer/<counter>             text: the current version id
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def utc_stamp(when: dt.datetime | None = None) -> str:
    """``yyyyMMddTHHmmssZ`` in UTC."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return when.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


class HadoopFiles:
    """Tiny file helper over the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(p).listStatus(self._path(p)))

    def files_below(self, root: str) -> Iterator[str]:
        """Places below ``root`` of all files there, whatever their names."""
        fs = self._fs(root)
        start = len(fs.makeQualified(self._path(root)).toString()) + 1
        found = fs.listFiles(self._path(root), True)
        while found.hasNext():
            yield found.next().getPath().toString()[start:]

    def address(self, p: str) -> tuple[str, str]:
        """A path with its file system, as Spark's readers show it and as an encoded address."""
        path = self._fs(p).makeQualified(self._path(p))
        return path.toString(), path.toUri().toString()

    def write_text(self, p: str, text: str, overwrite: bool = False) -> None:
        out = self._fs(p).create(self._path(p), overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class VersionedStore:
    """A table kept as immutable versions plus a pointer to the current one."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 csv_options: dict[str, str] | None = None, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.csv_options = csv_options or {}
        self.schema = schema
        self.files = HadoopFiles(spark)

    # -- paths ------------------------------------------------------------
    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def data_path(self, version: str) -> str:
        return f"{self.version_path(version)}/data"

    # -- pointer ----------------------------------------------------------
    def current_version(self) -> str | None:
        names = self.files.list_names(f"{self.root}/_pointer")
        if not names:
            return None
        return self.files.read_text(f"{self.root}/_pointer/{names[-1]}").strip()

    def versions(self) -> list[str]:
        return self.files.list_names(f"{self.root}/versions")

    def _move_pointer(self, version: str) -> None:
        names = self.files.list_names(f"{self.root}/_pointer")
        counter = int(names[-1]) + 1 if names else 1
        self.files.write_text(f"{self.root}/_pointer/{counter:012d}", version)

    def next_stamp(self) -> str:
        """A UTC stamp later than every existing version (stamps name dataset and model versions)."""
        stamp = utc_stamp()
        existing = self.versions()
        while stamp in existing or (existing and stamp <= existing[-1]):
            latest = dt.datetime.strptime(max(stamp, existing[-1]), "%Y%m%dT%H%M%SZ").replace(tzinfo=dt.timezone.utc)
            stamp = utc_stamp(latest + dt.timedelta(seconds=1))
        return stamp

    def next_counter(self) -> str:
        existing = [v for v in self.versions() if v.isdigit()]
        return f"{(int(existing[-1]) + 1) if existing else 0:09d}"

    # -- metadata ---------------------------------------------------------
    def meta(self, version: str) -> dict:
        p = f"{self.version_path(version)}/meta.json"
        return json.loads(self.files.read_text(p)) if self.files.exists(p) else {}

    # -- read / write -----------------------------------------------------
    def write_version(self, df: DataFrame, version: str, meta: dict | None = None,
                      move_pointer: bool = True) -> str:
        """Write ``df`` as a new version; never touches an existing version folder."""
        if self.files.exists(self.version_path(version)):
            raise FileExistsError(f"version {version} already exists under {self.root}")
        writer = df.write.mode("errorifexists")
        if self.fmt == "csv":
            writer.options(**self.csv_options).csv(self.data_path(version))
        else:
            writer.parquet(self.data_path(version))
        self.files.write_text(f"{self.version_path(version)}/meta.json", json.dumps(meta or {}, sort_keys=True))
        if move_pointer:
            self._move_pointer(version)
        return version

    def publish(self, version: str) -> None:
        """Move the pointer to an already written version."""
        if not self.files.exists(self.version_path(version)):
            raise FileNotFoundError(version)
        self._move_pointer(version)

    def read(self, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no current version under {self.root}")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        if self.fmt == "csv":
            return reader.options(**self.csv_options).csv(self.data_path(version))
        return reader.parquet(self.data_path(version))
