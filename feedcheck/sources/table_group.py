"""Tables that change together: new rows stay hidden until one small log entry names all of their folders."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.sources.sinks import _fs

#: Folders of rows by table and part of the table; a table without parts has one with an empty name.
Folders = dict[tuple[str, str], list[str]]


class TableGroup:
    """The tables below ``root``.

    A job first stages rows of any number of tables and then publishes them in one step. If it stops before
    that, readers and later runs see none of them. Tables can be kept in parts, such as buckets of keys, so
    that a change writes only the parts it touches; all other folders stay as they are.

    The log has one small file for each change, which names all folders. It is written under another name and
    then renamed, so it is there whole or not at all. One job at a time may publish.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: set[str] = set()

    def _entries(self) -> list[str]:
        fs, log = _fs(self.spark, f"{self.root}/log")
        names = [x.getPath().getName() for x in fs.listStatus(log)] if fs.exists(log) else []
        return sorted(x for x in names if x.endswith(".json"))

    def folders(self) -> Folders:
        """The published folders."""
        entries = self._entries()
        if not entries:
            return {}
        fs, path = _fs(self.spark, f"{self.root}/log/{entries[-1]}")
        stream = fs.open(path)
        try:
            rows = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return {(table, part): folders for table, part, folders in rows}

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame | None:
        """A table's published rows, of some parts or all; None if it was never published."""
        own = {part: folders for (name, part), folders in self.folders().items() if name == table}
        if not own:
            return None
        chosen = [x for part, folders in own.items() if parts is None or part in parts for x in folders]
        reader = self.spark.read.option("mergeSchema", True)
        return reader.parquet(*chosen) if chosen else reader.parquet(*next(iter(own.values()))).where(F.lit(False))

    def stage(self, rows: DataFrame, table: str, part: str | None = None) -> Folders:
        """Write ``rows`` where nobody reads them yet, one folder for each value of their column ``part``."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        self._staged.add(folder)
        if part is None:
            rows.write.parquet(folder)
            return {(table, ""): [folder]}
        # Each part's rows go to few tasks, and those of a large part to several.
        rows.hint("rebalance", F.col(part)).write.partitionBy(part).parquet(folder)
        fs, path = _fs(self.spark, folder)
        names = [x.getPath().getName() for x in fs.listStatus(path) if x.isDirectory()]
        return {(table, name.partition("=")[2]): [f"{folder}/{name}"] for name in names}

    def publish(self, *staged: Folders, replaced: Collection[tuple[str, str]] = ()) -> None:
        """Add staged folders to their tables, after taking all earlier ones out of the ``replaced`` parts."""
        current = {key: folders for key, folders in self.folders().items() if key not in replaced}
        for more in staged:
            for key, folders in more.items():
                current[key] = [*current.get(key, []), *folders]
        number = int(max(self._entries(), default="0.").partition(".")[0]) + 1
        fs, hidden = _fs(self.spark, f"{self.root}/log/_{uuid.uuid4().hex}")
        stream = fs.create(hidden, False)
        stream.write(bytearray(json.dumps([(*key, folders) for key, folders in current.items()]).encode()))
        stream.close()
        _, entry = _fs(self.spark, f"{self.root}/log/{number:09d}.json")
        if fs.exists(entry) or not fs.rename(hidden, entry):
            raise RuntimeError(f"another job has published to {self.root} at the same time")

    def drop_replaced(self) -> None:
        """Delete what this object staged and no table holds any more. DataFrames read before may need it."""
        held = {folder for folders in self.folders().values() for folder in folders}
        for folder in [x for x in self._staged if not any(y == x or y.startswith(f"{x}/") for y in held)]:
            fs, path = _fs(self.spark, folder)
            fs.delete(path, True)
            self._staged.remove(folder)
