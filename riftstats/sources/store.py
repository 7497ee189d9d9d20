"""Versioned tables and folders on any Hadoop file system.

Parquet has no ``MERGE INTO``, and overwriting a path that is being read
loses data.  A staging table is therefore a set of immutable versions::

    <root>/<name>/v00000007-1a2b3c4d/      data of version 7 (one write attempt)
    <root>/<name>/_published/v00000007     marker naming that attempt, created last

Every write goes to a fresh attempt folder and nothing is ever overwritten
or deleted.  A version becomes visible only when its marker exists, and the
marker is created after the data write has committed, so readers never see
a half-written table.  Publishing a version that is already published does
nothing, so a retried batch is harmless; a failed attempt leaves only an
unpublished folder behind.

The storage root is the cluster's shared folder (see ``storage_root``).
Nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

STORAGE_SETTING = "riftstats.storage.dir"
_MARKERS = "_published"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint directory, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def storage_root(spark: SparkSession) -> str:
    """Shared folder for staging versions, stream checkpoints and exports.

    In order: the ``riftstats.storage.dir`` setting, a ``riftstats`` folder
    under the checkpoint directory, or, in a local session only, one under the
    SQL warehouse directory.  A cluster without either setting is an error, as
    its machines would not see each other's files.
    """
    configured = spark.conf.get(STORAGE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/riftstats"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {STORAGE_SETTING} or spark.checkpoint.dir to a folder that all machines share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/riftstats"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint directory, set under the storage root only if none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(storage_root(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint directory and continue from the written copy.

    The frame is persisted first so that the count and the checkpoint write
    share one computation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def workspace(spark: SparkSession, folder: str) -> str:
    """Storage folder for the jobs run over the tables in ``folder``."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/ws-{digest}"


class _Fs:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.root = self._path_cls(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._path_cls(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def touch(self, *parts: str) -> None:
        self.fs.create(self.path(*parts), False).close()

    def write_text(self, text: str, *parts: str) -> None:
        """Create a small file holding ``text`` (fails if it already exists)."""
        out = self.fs.create(self.path(*parts), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_lines(self, *parts: str) -> list[str]:
        stream = self.fs.open(self.path(*parts))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return list(iter(reader.readLine, None))
        finally:
            stream.close()

    def list_files(self, *parts: str) -> list[str]:
        """Full paths of the files directly under a folder."""
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().toString() for s in self.fs.listStatus(p) if s.isFile()]

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; an error if that fails."""
        if not self.fs.rename(self._path_cls(source), self._path_cls(target)):
            raise OSError(f"could not rename {source} to {target}")


def place_folder(spark: SparkSession, written: str, place: str, replaced: str) -> None:
    """Put the folder ``written`` at ``place``; what was there before moves to the new path ``replaced``."""
    fs = _Fs(spark, place)
    for path in (place, replaced):
        fs.fs.mkdirs(fs._path_cls(path).getParent())
    if fs.exists():
        fs.move(place, replaced)
    fs.move(written, place)


class _Versions:
    """Numbered versions of a location, each published by a marker naming its attempt folder."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.location = f"{root.rstrip('/')}/{name}"
        self.fs = _Fs(spark, self.location)

    def versions(self) -> list[int]:
        names = self.fs.list_names(_MARKERS)
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def next_version(self) -> int:
        current = self.current_version()
        return 1 if current is None else current + 1

    def new_attempt(self, version: int) -> str:
        """A fresh folder for one write attempt of ``version``."""
        return f"{self.location}/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def mark_published(self, version: int, attempt: str, note: str = "") -> None:
        """Make ``attempt`` visible as ``version``; ``note`` is one line kept with it."""
        inside = attempt.startswith(self.location + "/")
        target = attempt.rsplit("/", 1)[-1] if inside else attempt
        self.fs.write_text(f"{target}\n{note}", _MARKERS, f"v{version:08d}")

    def note_of(self, version: int) -> str:
        """The note published with ``version``."""
        return (self.fs.read_lines(_MARKERS, f"v{version:08d}") + ["", ""])[1]

    def path_of(self, version: int | None = None) -> str:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"{self.location} has no published version")
        target = self.fs.read_lines(_MARKERS, f"v{v:08d}")[0]
        return target if "/" in target else f"{self.location}/{target}"


class VersionedFolder(_Versions):
    """A folder of files published as immutable numbered versions."""

    def current_path(self) -> str | None:
        return self.path_of() if self.exists() else None


class VersionedTable(_Versions):
    """A staging table published as immutable numbered Parquet versions."""

    def read(self, version: int | None = None) -> DataFrame:
        """The published version (the latest by default)."""
        return self.spark.read.parquet(self.path_of(version))

    def read_all(self) -> DataFrame:
        """The rows of all published versions, for tables whose versions hold only what is new."""
        return self.spark.read.parquet(*[self.path_of(v) for v in self.versions()])

    def publish(self, df: DataFrame, version: int | None = None, note: str = "") -> int:
        """Write ``df`` as ``version`` (default: the next number) and make it current.

        A version that is already published is left as it is.
        """
        if version is None:
            version = self.next_version()
        elif version in self.versions():
            return version
        attempt = self.new_attempt(version)
        df.write.parquet(attempt)
        self.mark_published(version, attempt, note)
        return version

    def publish_link(self, path: str, note: str = "") -> int:
        """Make the data folder ``path`` of another table current here, without copying it."""
        version = self.next_version()
        self.mark_published(version, path, note)
        return version
