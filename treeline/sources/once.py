"""Small files in the shared folder that are created once and never changed.

A file appears complete, under a name that nobody had before, or not at all. Two
jobs that want the same name can't both get it, which is enough to claim a number
and to switch many tables in one step. Stores that can't refuse to replace a file
still show complete files only, but jobs that create one at the same moment may
then both succeed.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class OnceFolder:
    """A folder of such files, on any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        conf = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(self._files.getUri(), conf)
        self._keep_old = spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)

    def _file(self, name: str):
        return self._hadoop.Path(self._path, name)

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        found = (status.getPath().getName() for status in self._files.listStatus(self._path))
        return sorted(name for name in found if not name.startswith((".", "_")))

    def read(self, name: str) -> str:
        stream = self._files.open(self._file(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> bool:
        """Creates the file; False, and nothing changed, if the name is taken."""
        if self._files.exists(self._file(name)):
            return False
        draft = self._file(f"_{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(text.encode())
        stream.close()
        try:
            self._context.rename(draft, self._file(name), self._keep_old)
        except Py4JJavaError as error:
            self._files.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True
