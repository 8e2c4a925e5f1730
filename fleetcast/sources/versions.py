"""Stored tables that several jobs may update at once.

A table is split by a column, such as the day, into parts whose files never change.  A version is a small numbered file that
names the folder of each part and holds notes of the job that wrote it.  An update writes only the parts it changes and then
puts the next version in place, unless somebody else has done so meanwhile; then it starts anew from that version.  So
readers see whole versions, no update is lost, and what an update stores grows with what it changes.

Files that no version in use names are left to a retention job; ``unused`` lists them.  Putting a version in place needs a
store whose rename doesn't replace an existing file, such as HDFS."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Version:
    """Version 0 is the table before anything was stored."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Change:
    """New contents of the parts named in ``replaced``; a part without rows goes."""

    rows: DataFrame
    replaced: Iterable[str]
    notes: dict = field(default_factory=dict)


class StoredTable:
    """The table at ``path``, split by the text of the column ``by``; rows are sorted by ``order`` within files."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str, order: tuple[str, ...]) -> None:
        self.spark, self.path, self.schema, self.by, self.order = spark, path.rstrip("/"), schema, by, order
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._paths.Path(f"{self.path}/{name}" if name else self.path)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(f.getPath().getName() for f in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def current(self) -> Version:
        numbers = [name for name in self._names("versions") if name.endswith(".json")]
        return self._load(numbers[-1]) if numbers else Version()

    def before(self, version: Version) -> Version:
        """The version that ``version`` followed."""
        return self._load(f"{version.number - 1:012d}.json") if version.number > 1 else Version()

    def _load(self, name: str) -> Version:
        text = self.spark.read.text(f"{self.path}/versions/{name}", wholetext=True).first()[0]
        return Version(**json.loads(text))

    def read(self, version: Version | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of a version, by default the current one, and of the given parts only if there are any."""
        held = (version or self.current()).parts
        folders = [held[p] for p in (held if parts is None else parts) if p in held]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def update(self, change: Callable[[Version], Change | None]) -> Version:
        """Put in place what ``change`` makes of the current version; it is called again if another update came first.

        Without a change, the version stays as it is."""
        while True:
            base = self.current()
            made = change(base)
            if made is None:
                return base
            folder = f"data/{uuid.uuid4().hex}"
            rows = made.rows.select(*self.schema.names).withColumn("part", F.col(self.by).cast("string"))
            rows = rows.repartitionByRange("part", *self.order).sortWithinPartitions("part", *self.order)
            rows.write.partitionBy("part").parquet(f"{self.path}/{folder}")
            written = {name[5:]: f"{folder}/{name}" for name in self._names(folder) if name.startswith("part=")}
            kept = {p: f for p, f in base.parts.items() if p not in set(made.replaced)}
            following = Version(base.number + 1, kept | written, made.notes)
            if self._put(following):
                return following
            self._fs.delete(self._path(folder), True)  # written by this call and named by no version

    def _put(self, version: Version) -> bool:
        """Whether the version could be put in place as the next one."""
        draft, final = self._path(f"drafts/{uuid.uuid4().hex}"), self._path(f"versions/{version.number:012d}.json")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(version.__dict__), "utf-8"))
        out.close()
        self._fs.mkdirs(self._path("versions"))
        done = not self._fs.exists(final) and self._fs.rename(draft, final)
        if not done:
            self._fs.delete(draft, False)
        return done

    def unused(self, keep: int = 2) -> list[str]:
        """Folders of parts that none of the last ``keep`` versions names."""
        versions = [self._load(name) for name in self._names("versions")[-keep:]]
        named = {folder for v in versions for folder in v.parts.values()}
        stored = [f"data/{d}/{p}" for d in self._names("data") for p in self._names(f"data/{d}") if p.startswith("part=")]
        return [f"{self.path}/{folder}" for folder in stored if folder not in named]
