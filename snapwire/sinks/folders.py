"""Folders that appear whole or not at all.

Writers here never delete.  A folder is written under a hidden ``_attempts`` sibling
and renamed into place only after Spark's commit succeeded, so a reader sees either
the previous content or the complete new one:

* :func:`write_once` - create a folder if it does not exist yet (staging, batches).
* :func:`replace_folder` - swap a new version in; the old one is retired, not deleted.

Paths go through the Hadoop ``FileSystem`` of the session, so they work on HDFS,
object stores and local disks alike (renames are atomic on HDFS and local disks).
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's ``spark.checkpoint.dir``.

    When the session names none (a local test session), a fresh local folder is made
    and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local($|\[)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        root = tempfile.mkdtemp(prefix="snapwire-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under :func:`work_root` for one job run."""
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


def new_run_id() -> str:
    """An id for a run that is no rerun of another."""
    return f"run-{uuid.uuid4().hex[:16]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed write (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _jvm_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    ps, fs = _jvm_path(spark, src)
    pd, _ = _jvm_path(spark, dst)
    if not fs.rename(ps, pd):
        raise OSError(f"could not rename {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting one this job owns)."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None if there is none."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _attempt_path(final: str) -> str:
    parent, _, name = final.rstrip("/").rpartition("/")
    return f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"


def write_once(spark: SparkSession, final: str, write: Callable[[str], None]) -> bool:
    """Make ``final`` by calling ``write(path)`` on a private path, then renaming it.

    Returns False, writing nothing, when ``final`` is already complete.  A crashed
    attempt leaves only its private ``_attempts`` folder behind, never a partial
    ``final``.
    """
    final = final.rstrip("/")
    if is_complete(spark, final):
        return False
    if exists(spark, final):
        raise OSError(f"{final} exists but holds no completed write")
    attempt = _attempt_path(final)
    write(attempt)
    if not is_complete(spark, attempt):
        raise OSError(f"write to {attempt} did not complete")
    mkdirs(spark, final.rpartition("/")[0])
    rename(spark, attempt, final)
    return True


def replace_folder(spark: SparkSession, final: str, write: Callable[[str], None]) -> str | None:
    """Replace ``final`` with a freshly written version, leaving sibling folders alone.

    The new version is written privately first; if that fails, ``final`` is untouched
    and stays readable, and if it cannot be renamed in, the old one is put back.  On success the old version is moved to
    ``{parent}/_retired/{name}-{timestamp}`` (returned) and the new one renamed in.
    """
    final = final.rstrip("/")
    attempt = _attempt_path(final)
    write(attempt)
    if not is_complete(spark, attempt):
        raise OSError(f"write to {attempt} did not complete")
    return swap_in(spark, attempt, final)


def retire(spark: SparkSession, final: str) -> str:
    """Move a folder to ``_retired`` beside it, where it stays readable; returns its new path."""
    parent, _, name = final.rpartition("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    mkdirs(spark, f"{parent}/_retired")
    rename(spark, final, f"{parent}/_retired/{name}-{stamp}")
    return f"{parent}/_retired/{name}-{stamp}"


def swap_in(spark: SparkSession, new: str, final: str) -> str | None:
    """Rename the finished folder ``new`` to ``final``; returns where the old version went, or None."""
    retired = None
    if exists(spark, final):
        retired = retire(spark, final)
    else:
        mkdirs(spark, final.rpartition("/")[0])
    try:
        rename(spark, new, final)
    except Exception:
        if retired:
            rename(spark, retired, final)
        raise
    return retired
