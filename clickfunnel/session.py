"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or serving tables put
them under the folder the cluster names in ``spark.checkpoint.dir``, which must
be visible to every executor. Only a local-mode session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the session runs in local mode, a fresh folder is
    made and set as the checkpoint directory; on a cluster that is an error,
    since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="clickfunnel-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_KEY, root)
    except Exception:
        pass
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name, unique to this call, under the checkpoint root.

    Nothing is created: writers create it, and a new name per run means no run
    ever needs to clear a previous one.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; without a scheme it is a path of the session's default file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists.

    The text is written under a hidden name and then renamed, so readers see
    either no file or the whole text.
    """
    fs, p = _fs(spark, path)
    hidden = _fs(spark, f"{p.getParent()}/.{p.getName()}-{uuid.uuid4().hex[:12]}")[1]
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(hidden, p):
        fs.delete(hidden, False)
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
