"""Published tables in a shared folder.

Each table is a folder with a small commit log. A commit names the Parquet
folders that make up the table and says whether they replace the earlier
contents or are appended to them. Data is always written to a fresh folder
first; the table only changes when its commit file is created, which is a
single atomic create. Readers therefore never see a half-written table, a
stopped job leaves the published version untouched, and a new version can be
written while the old one is still being read.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG = "_log"


@dataclass
class Commit:
    seq: int
    op: str               # "replace" or "append"
    paths: list[str]
    schema: str           # StructType as JSON
    info: dict


class _FileSystem:
    """Thin access to the cluster file system through Hadoop's API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def list_files(self, path: str) -> list[tuple[str, int, int]]:
        """(path, size, modification time) of the files under ``path``, recursively."""
        p = self._path(path)
        fs = self._fs(p)
        out = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            out.append((s.getPath().toString(), int(s.getLen()), int(s.getModificationTime())))
        return sorted(out)

    def list_status(self, path: str) -> list[tuple[str, str, int, int, bool]]:
        """(name, path, size, modification time, is folder) of a folder's entries."""
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return [(st.getPath().getName(), st.getPath().toString(), int(st.getLen()),
                 int(st.getModificationTime()), bool(st.isDirectory()))
                for st in fs.listStatus(p)]

    def create_new(self, path: str, text: str) -> bool:
        """Create a file that must not exist yet; False if it already does.

        The text is written under another name first, so the file is never seen without it. Any
        failure but an existing file is raised.
        """
        p, draft = self._path(path), self._path(f"{path}.{uuid.uuid4().hex}.draft")
        fs = self._fs(p)
        if fs.exists(p):
            return False
        out = fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.makeQualified(p).toUri(), self._conf)
        keep_existing = self._gateway.new_array(
            self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(p), keep_existing)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
            fs.delete(draft, False)
            return False
        return True

    def read_text(self, path: str) -> str:
        p = self._path(path)
        stream = self._fs(p).open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(self._fs(p).makeQualified(p).toString())


class TableStore:
    """A folder of published tables with atomic replace and append."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = _FileSystem(spark)
        self.root = root.rstrip("/")

    # ---- locations -------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_data_path(self, name: str) -> str:
        """A fresh folder for a new version or batch of ``name``."""
        stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        return f"{self.table_dir(name)}/data-{stamp}"

    # ---- commit log ------------------------------------------------------
    def commits(self, name: str) -> list[Commit]:
        log_dir = f"{self.table_dir(name)}/{_LOG}"
        out = []
        for fname in sorted(self.fs.list_names(log_dir)):
            if not fname.endswith(".json"):
                continue
            d = json.loads(self.fs.read_text(f"{log_dir}/{fname}"))
            out.append(Commit(int(fname[:-5]), d["op"], d["paths"], d["schema"], d.get("info", {})))
        return out

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))

    def latest_info(self, name: str) -> dict | None:
        c = self.commits(name)
        return c[-1].info if c else None

    def commit(self, name: str, op: str, paths: list[str], schema: T.StructType,
               info: dict | None = None, after: int | None = None) -> int:
        """Publish ``paths`` as the new content (replace) or extra content (append).

        With ``after``, the commit fails unless the table's last commit is still that one, so a
        change worked out from one version never hides another job's commit.
        """
        if op not in ("replace", "append"):
            raise ValueError(op)
        body = json.dumps({"op": op, "paths": list(paths), "schema": schema.json(),
                           "info": info or {}})
        log_dir = f"{self.table_dir(name)}/{_LOG}"
        while True:
            existing = self.commits(name)
            seq = existing[-1].seq + 1 if existing else 0
            if after is not None and seq != after + 1:
                raise RuntimeError(f"table {name} was changed by another job; run the merge again")
            if self.fs.create_new(f"{log_dir}/{seq:020d}.json", body):
                return seq

    # ---- reading and writing ---------------------------------------------
    def current(self, name: str) -> tuple[list[str], T.StructType]:
        commits = self.commits(name)
        if not commits:
            raise KeyError(f"table {name} is not published in {self.root}")
        start = max(i for i, c in enumerate(commits) if c.op == "replace") \
            if any(c.op == "replace" for c in commits) else 0
        paths: list[str] = []
        for c in commits[start:]:
            paths.extend(c.paths)
        return paths, T.StructType.fromJson(json.loads(commits[-1].schema))

    def files(self, name: str) -> list[str]:
        """The data files of the table as it is now."""
        return [f for path in self.current(name)[0] for f, *_ in self.fs.list_files(path)
                if f.endswith(".parquet")]

    def read(self, name: str) -> DataFrame:
        paths, schema = self.current(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, name: str, df: DataFrame, op: str = "replace", info: dict | None = None) -> str:
        """Write ``df`` to a fresh folder, then publish it in one step."""
        path = self.new_data_path(name)
        df.write.parquet(path)
        self.commit(name, op, [path], df.schema, info)
        return path
