"""The state of a stored table, committed as a whole.

A table is a folder of data files and of numbered manifests, small JSON files that say
which data count. Writers put new data beside the old and then add a manifest, which
appears under its name only when it is complete. Readers take the newest one, so they
never see half of a write, whatever other files lie in the folder, and don't rely on
markers that Spark may be set not to write.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

_NAME = re.compile(r"manifest-(\d{12})\.json")


class Manifests:
    """The manifests in ``folder``; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _files(self, name: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _newest(self) -> int:
        """Number of the newest manifest; 0 without any."""
        files, path = self._files()
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return max((int(m[1]) for m in map(_NAME.fullmatch, names) if m), default=0)

    def read(self) -> dict | None:
        """The committed state; none before the first commit."""
        number = self._newest()
        if not number:
            return None
        text = self.spark.read.text(f"{self.folder}/manifest-{number:012d}.json", wholetext=True).first()[0]
        return json.loads(text)

    def commit(self, state: dict) -> None:
        """Make ``state`` the committed one; fails if another writer was faster."""
        files, draft = self._files(f"_{uuid.uuid4().hex}.json")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        _, target = self._files(f"manifest-{self._newest() + 1:012d}.json")
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"{target} was written by another writer")
