"""Named snapshots of a table that appear whole or not at all.

A snapshot's rows go to a folder that no earlier run has used.  Once Spark has committed them, a small entry file is
renamed to its final place, and that one rename is the switch: readers find the former snapshot until then and the
new one afterwards.  A run that is stopped while it writes leaves only a folder that no entry names.

An entry also keeps a mark of the input that its snapshot was made from, so a rerun can tell which snapshots still
stand, and any numbers the writer wants to keep beside the rows.  Folders that no entry names any more stay until the
store is cleaned up from outside, so a reader is never cut off.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class SnapshotStore:
    """The snapshots under one folder, each known by its name (letters, digits, ``-`` and ``_``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _entry_path(self, name: str):
        return self._hadoop.fs.Path(f"{self.folder}/entries/{name}.json")

    def entry(self, name: str) -> dict | None:
        """``{"rows": folder, "made_from": mark, "notes": {...}}`` of a finished snapshot, or None."""
        path = self._entry_path(name)
        files = path.getFileSystem(self._conf)
        if not files.exists(path):
            return None
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        entry = self.entry(name)
        if entry is None:
            raise LookupError(f"no finished snapshot {name!r} in {self.folder}")
        return self.spark.read.parquet(entry["rows"])

    def publish(self, name: str, df: DataFrame, made_from: str = "", notes: Callable[[DataFrame], dict] | None = None) -> dict:
        """Write ``df`` and make it the snapshot ``name``; ``notes`` gets the written rows and returns what to keep beside them."""
        rows = f"{self.folder}/rows/{name}-{uuid.uuid4().hex}"
        df.write.parquet(rows, compression="zstd")
        entry = {"rows": rows, "made_from": made_from, "notes": notes(self.spark.read.schema(df.schema).parquet(rows)) if notes else {}}
        self._switch(name, json.dumps(entry))
        return entry

    def publish_once(self, name: str, build: Callable[[], DataFrame], made_from: str, notes: Callable[[DataFrame], dict] | None = None) -> dict:
        """The entry of the snapshot ``name``, which is built and published only if none made from the same input is there."""
        entry = self.entry(name)
        return entry if entry and entry["made_from"] == made_from else self.publish(name, build(), made_from, notes)

    def _switch(self, name: str, text: str) -> None:
        final = self._entry_path(name)
        draft = self._hadoop.fs.Path(f"{self.folder}/drafts/{uuid.uuid4().hex}")
        files = final.getFileSystem(self._conf)
        files.mkdirs(final.getParent())
        stream = files.create(draft)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename = self._hadoop.fs.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._hadoop.fs.FileContext.getFileContext(final.toUri() if final.toUri().getScheme() else files.getUri(), self._conf).rename(
            draft, final, options)
