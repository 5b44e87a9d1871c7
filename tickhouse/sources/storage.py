"""Small file-system helpers on Hadoop's FileSystem, so the same code works on
local disks, HDFS and object stores.

Only metadata operations (exists, list, rename, tiny text files) go through
here; all data is read and written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def list_names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def data_files(self, path: str) -> list[str]:
        """Full paths of the visible files in a folder, or of ``path`` alone if it is a file."""
        p, fs = self._path(path)
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if not s.getPath().getName().startswith(("_", ".")))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
        s, fs = self._path(src)
        d, _ = self._path(dst)
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"could not move {src} to {dst}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small file: written under a hidden name, then renamed into place.

        Existing files are never replaced; callers version their file names.
        """
        p, fs = self._path(path)
        if fs.exists(p):
            raise FileExistsError(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, p):
            raise OSError(f"could not create {path}")

    def read_text(self, path: str) -> str | None:
        p, fs = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def has_data_files(self, path: str) -> bool:
        """True if the folder holds any visible (non ``_``/``.``) entry."""
        return any(not n.startswith(("_", ".")) for n in self.list_names(path))
