"""Session settings and the shared working folder.

Jobs that write (processed tables, append-only logs, models, stream
checkpoints) put their output under one working folder. On a cluster that
folder is the shared checkpoint directory named by ``spark.checkpoint.dir``;
only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WORKSPACE_KEY = "riskloom.workspace"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All stored instants are UTC, and calendar days, parsed event times and
    version stamps are UTC as well, so the session time zone is UTC. A JSON object
    that repeats a key is valid; its last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without it (tests, a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Working folder for outputs derived from the tables in ``data_dir``.

    Each input folder gets its own subfolder so that jobs over different
    inputs never read each other's processed tables or logs, and each library
    version its own, so a stream never resumes state written by another one.
    """
    try:
        base = spark.conf.get(_WORKSPACE_KEY)
    except Exception:
        base = None
    if not base:
        base = os.path.join(checkpoint_root(spark), "riskloom")
    from riskloom import __version__

    key = hashlib.sha1(_hadoop(spark, data_dir)[1].toString().encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, f"v{__version__}", key)


def fresh_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    import uuid

    return os.path.join(workspace(spark, data_dir), "runs", kind, uuid.uuid4().hex)


def _hadoop(spark: SparkSession, path: str):
    """The file system that Spark uses for ``path``, and the path in full."""
    jvm = spark.sparkContext._jvm
    plain = jvm.org.apache.hadoop.fs.Path(path)
    fs = plain.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(plain)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    fs, full = _hadoop(spark, path)
    return bool(fs.exists(full))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system that Spark uses for it."""
    fs, full = _hadoop(spark, path)
    return bool(fs.exists(full) and fs.getFileStatus(full).isDirectory())
