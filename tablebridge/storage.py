"""File-system calls through Hadoop ``FileSystem``.

This is the only module that talks to the JVM gateway, so it needs a classic
(non-Connect) ``SparkSession``.  Every call is a metadata operation on the
driver; no data passes through it but small files and the starts of others.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    size: int
    modified_ms: int


def _path(spark: SparkSession, path: str):
    # Kept on the context: the Path class, the Hadoop configuration and the file systems
    # already resolved, by scheme and authority.  Each gateway call is a round trip,
    # so a job that touches many paths resolves every file system only once.
    sc = spark.sparkContext
    cached = getattr(sc, "_tablebridge_files", None)
    if cached is None:
        cached = sc._tablebridge_files = (sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration(), {})
    path_class, conf, systems = cached
    p = path_class(path)
    parts = urlsplit(path)
    key = (parts.scheme, parts.netloc) if len(parts.scheme) > 1 else ("", "")
    fs = systems.get(key)
    if fs is None:
        fs = p.getFileSystem(conf)
        systems[key] = fs
    return fs, p


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority added)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct entries of a folder, one level, hidden names included."""
    fs, p = _path(spark, path)
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(Entry(str(sp.toString()), str(sp.getName()), bool(st.isDirectory()),
                         int(st.getLen()), int(st.getModificationTime())))
    return sorted(out, key=lambda e: e.path)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.delete(p, recursive))


def read_start(spark: SparkSession, path: str, size: int) -> bytes:
    """The first ``size`` bytes of a file, or all if it has fewer."""
    fs, p = _path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readNBytes(size))
    finally:
        source.close()


def write_bytes(spark: SparkSession, path: str, data: bytes, overwrite: bool = True) -> None:
    """Create a small file (markers, notes) with the given content."""
    fs, p = _path(spark, path)
    out = fs.create(p, overwrite)
    try:
        if data:
            out.write(bytearray(data))
    finally:
        out.close()


def touch(spark: SparkSession, path: str) -> None:
    write_bytes(spark, path, b"")
