"""A small dictionary on shared storage that several jobs may change at once."""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class SharedState:
    """JSON files ``<number>.json`` in one folder, of which the highest number counts.

    A change writes the next number and never replaces a file, so readers see the
    old state or the new one, and of two jobs that write one number the second
    starts again from the other's state.  It takes a few file system calls
    and no Spark job.
    """

    _one_writer = threading.Lock()  # some local file systems rename over an existing file

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts):
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def _newest(self) -> int:
        if not self._files.exists(self._folder):
            return 0
        names = (status.getPath().getName() for status in self._files.listStatus(self._folder))
        return max((int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name)), default=0)

    def _load(self, number: int) -> dict:
        if not number:
            return {}
        stream = self._files.open(self._path(self._folder, f"{number}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self) -> dict:
        return self._load(self._newest())

    def update(self, change: Callable[[dict], None]) -> None:
        """Apply ``change`` to the state as it is now, and store what comes out."""
        with self._one_writer:
            while True:
                number = self._newest()
                state = self._load(number)
                change(state)
                draft, target = self._path(self._folder, f"_{uuid.uuid4().hex}"), self._path(self._folder, f"{number + 1}.json")
                out = self._files.create(draft, False)
                out.write(bytearray(json.dumps(state, sort_keys=True), "utf-8"))
                out.close()
                if not self._files.exists(target) and self._files.rename(draft, target):
                    return
                self._files.delete(draft, False)
