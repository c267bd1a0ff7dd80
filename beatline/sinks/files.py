"""Small files and folder renames on the shared file system, through Spark's own file clients.

These are the steps that make an output appear at once or not at all: a folder
or file is written under another name and then renamed, which fails where
something of that name exists already.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _is_taken(error: Py4JJavaError) -> bool:
    """Whether a file operation failed because the name exists already."""
    return error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException"


class SharedFiles:
    """The file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._fs, self._conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        self._files = self._path(root).getFileSystem(self._conf)
        self._context = self._fs.FileContext.getFileContext(self._files.getUri(), self._conf)
        self._no_options = spark.sparkContext._gateway.new_array(self._fs.Options.Rename, 0)

    def _path(self, path: str):
        return self._fs.Path(path)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """The names in a folder, without hidden ones; none if there is no such folder."""
        if not self.exists(folder):
            return []
        found = [s.getPath().getName() for s in self._files.listStatus(self._path(folder))]
        return [n for n in found if not n.startswith(("_", "."))]

    def sizes(self, folder: str) -> list[int]:
        """The sizes of all data files below a folder."""
        if not self.exists(folder):
            return []
        found = []
        for status in self._files.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                found += self.sizes(status.getPath().toString()) if status.isDirectory() else [status.getLen()]
        return found

    def rename(self, source: str, target: str) -> bool:
        """Move a file or folder to a name not yet taken; False if it is."""
        self._files.mkdirs(self._path(target).getParent())
        try:
            self._context.rename(self._path(source), self._path(target), self._no_options)
        except Py4JJavaError as error:
            if not _is_taken(error):
                raise
            return False
        return True

    def copy(self, source: str, target: str) -> None:
        """Copy a folder to a name not yet taken; it appears there whole."""
        partial = f"{target.rsplit('/', 1)[0]}/_copy-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(partial).getParent())
        self._fs.FileUtil.copy(self._files, self._path(source), self._files, self._path(partial), False, self._conf)
        self.rename(partial, target)

    def read(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> bool:
        """Write a small text file whole; False, and no change, if it exists already."""
        partial = f"{path.rsplit('/', 1)[0]}/_new-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(partial), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.rename(partial, path):
            return True
        self.remove_own(partial)
        return False

    def remove_own(self, path: str) -> None:
        """Remove a file or folder that the caller has made itself in this run."""
        self._files.delete(self._path(path), True)

    @contextmanager
    def claim(self, folder: str, lease_seconds: float = 60, wait_seconds: float = 0) -> Iterator[bool]:
        """Whether the caller alone holds the claim that ``folder`` stands for.

        A claim is a numbered file, created atomically, renewed while it is held
        and removed at the end. One that a killed run has left lapses after
        ``lease_seconds``. Clocks may differ by a fraction of that time.
        """
        give_up = time.time() + wait_seconds
        own = self._take(folder, lease_seconds)
        while own is None and time.time() < give_up:
            time.sleep(0.05)
            own = self._take(folder, lease_seconds)
        if own is None:
            yield False
            return
        done = threading.Event()

        def renew() -> None:
            while not done.wait(lease_seconds / 6):
                self._files.create(own, True).close()

        renewing = threading.Thread(target=renew, daemon=True)
        renewing.start()
        try:
            yield True
        finally:
            done.set()
            renewing.join()
            self._files.delete(own, False)

    def _take(self, folder: str, lease_seconds: float):
        """The path of a new claim, or None while another one is in force."""
        self._files.mkdirs(self._path(folder))
        claims = {int(s.getPath().getName()): s.getModificationTime() / 1000
                  for s in self._files.listStatus(self._path(folder))}
        last = max(claims, default=0)
        if claims and claims[last] >= time.time() - lease_seconds:
            return None
        own = self._path(f"{folder}/{last + 1}")
        try:
            return own if self._files.createNewFile(own) else None
        except Py4JJavaError as error:
            if not _is_taken(error):
                raise
            return None


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Have ``write`` fill a new folder, then give it the name ``path`` in one step.

    Does nothing, and returns False, if ``path`` exists: its output is complete.
    A failed write leaves nothing under that name.
    """
    files = SharedFiles(spark, path)
    if files.exists(path):
        return False
    staging = f"{path.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    try:
        write(staging)
        return files.rename(staging, path)
    finally:
        files.remove_own(staging)
