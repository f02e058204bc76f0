"""Where jobs keep the tables, models and streaming progress they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` so that lost executors, restarted drivers and later
jobs all see the same files. When a local session has no such setting (a
laptop or a test run), a fresh private folder is created and registered as the
session's checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up once if it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF} to a folder every executor can reach before running churnlab jobs")
    root = tempfile.mkdtemp(prefix="churnlab-")
    spark.conf.set(_CONF, root)
    sc.setCheckpointDir(root)
    return root


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder that is the same on every run of ``job`` over the same inputs.

    Restartable jobs (incremental loads, streams, saved models) keep their
    progress here so a rerun resumes instead of starting over.
    """
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/churnlab/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/churnlab/{job}/run-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog name, so repeated runs in one session never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Reused intermediate results (prepared features, predictions) are written
    once; later stages and recomputations after an executor loss read them
    back instead of replaying the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Open blocks of ``compiled_code`` in each session, also of several threads, and the session's own limit.
_LIMITED: dict[SparkSession, tuple[int, str]] = {}
_LIMITING = Lock()


@contextmanager
def compiled_code(spark: SparkSession):
    """Within the block, Spark runs wide rows through methods short enough for the JVM to compile.

    HotSpot interprets every method of more than 8,000 bytes, and the one that Spark generates for a stage over
    a hundred columns is longer. Such a stage then runs operator by operator, several times as fast.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    with _LIMITING:
        blocks, before = _LIMITED.get(spark, (0, None))
        if not blocks:
            before = spark.conf.get(limit)
            spark.conf.set(limit, str(min(8000, int(before))))
        _LIMITED[spark] = blocks + 1, before
    try:
        yield
    finally:
        with _LIMITING:
            blocks, before = _LIMITED.pop(spark)
            if blocks > 1:
                _LIMITED[spark] = blocks - 1, before
            else:
                spark.conf.set(limit, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def mark_done(spark: SparkSession, path: str) -> None:
    """Write a completion marker after everything under ``path`` is saved."""
    spark.createDataFrame([("done",)], "state string").coalesce(1).write.mode("overwrite").json(
        f"{path}/_committed")


def is_done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_committed/_SUCCESS")


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every file under ``path``, which Spark lists too to plan a scan."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    files, found = fs.listFiles(root, True), {}
    while files.hasNext():
        st = files.next()
        found[st.getPath().toString()] = f"{st.getLen()}|{st.getModificationTime()}"
    return found


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times).

    Saved fitted state is keyed by it, so state fitted on older data is never
    reused once the data changes.
    """
    return hashlib.sha1(repr(sorted(input_files(spark, path).items())).encode()).hexdigest()[:16]


def check_inputs(spark: SparkSession, path: str, progress: str) -> None:
    """Stops if a file that a stream may have loaded has been replaced since.

    A stream remembers files by name and would keep the old content. ``progress`` is the stream's own
    folder, where the files seen so far are noted.
    """
    now, noted = input_files(spark, path), f"{progress}/_inputs"
    seen = {}
    if path_exists(spark, noted):
        seen = {r["file"]: r["state"] for r in spark.read.schema("file string, state string").json(noted).collect()}
    changed = sorted(f for f, state in seen.items() if now.get(f, state) != state)
    if changed:
        raise RuntimeError(f"{changed[0]} was replaced after it had been loaded; start the stream in a new folder to load it again")
    new = [(f, state) for f, state in now.items() if f not in seen]
    if new:
        spark.createDataFrame(new, "file string, state string").coalesce(1).write.mode("append").json(noted)


_MEMO: dict[tuple[str, str], object] = {}


def remember(spark: SparkSession, path: str, build):
    """The object saved at ``path``, built (or loaded) once per Spark application.

    Fitted models are small driver-side objects; keeping them for the life of
    the application saves reloading them for every job that scores with them.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def written_table(spark: SparkSession, path: str, build) -> DataFrame:
    """Parquet table at ``path``, written from ``build()`` the first time it is asked for.

    Shared intermediate results are written once to the shared folder and read
    back by every later job; the completion marker is written last, so a job
    stopped midway leaves nothing that counts as done.
    """
    if not is_done(spark, path):
        with compiled_code(spark):
            build().write.mode("overwrite").parquet(f"{path}/data")
        mark_done(spark, path)
    return spark.read.parquet(f"{path}/data")
