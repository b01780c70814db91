"""Where jobs keep the files they write.

Jobs that write (the master, summary tables, exports, stream checkpoints)
place their output under the cluster's shared checkpoint folder, named by the
session setting ``spark.checkpoint.dir``. That folder is visible to every
executor, so written tables survive the loss of an executor and can be used to
cut long lineages. When the setting is absent and Spark runs in local mode, a
fresh folder under the system temporary directory is taken and registered as
the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

from carelens import __version__

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set up if local)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="carelens-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


# Tables whose files decide whether stored results of a tables folder still hold.
INPUT_TABLES = ("provider_services", "provider_enrollment", "state_codes")


def input_files(spark: SparkSession, source: str) -> set[str]:
    """Path, size and modification time of every data file of the input tables.

    Read from the file system's listing (no data is read) at every depth.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = set()
    for table in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                status = files.next()
                if not status.getPath().getName().startswith(("_", ".")):
                    entries.add(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return entries


def source_fingerprint(spark: SparkSession, source: str) -> str:
    """Location and data files of the input tables.

    A file that is added to, replaced in or removed from any folder of a table
    gives a different fingerprint.
    """
    return "|".join([source, *sorted(input_files(spark, source))])


def _job_dir(spark: SparkSession, job: str, key: str, parts: tuple[str, ...]) -> str:
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return "/".join([shared_root(spark), "carelens", job, digest, *parts])


def output_dir(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable folder for one job's outputs from one input ``source``.

    The folder name is derived from the library version, the job and the
    input's fingerprint, so runs over different (or changed) inputs never
    share outputs, while a rerun over the same input finds and replaces what
    the previous run left.
    """
    return _job_dir(spark, job, f"{__version__}|{job}|{source_fingerprint(spark, source)}", parts)


def state_dir(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A folder for what a job carries from run to run: stream progress and merged tables.

    A run goes on where the last one stopped when files have been added since.
    If a file that an earlier run may have read was replaced or removed, what was
    carried no longer holds, and a new folder is begun. The files are listed in
    ``inputs`` beside it.
    """
    root = _job_dir(spark, job, f"state|{job}|{source.rstrip('/')}", ())
    files = input_files(spark, source)
    generation = 0
    while (known := _listed_inputs(spark, f"{root}/{generation}")) is not None and not known <= files:
        generation += 1
    if known != files:
        _write_lines(spark, f"{root}/{generation}/inputs", files)
    return "/".join([root, str(generation), *parts])


def _listed_inputs(spark: SparkSession, folder: str) -> set[str] | None:
    """The input files of earlier runs; where a stop left only a new list, that one."""
    known = _read_lines(spark, f"{folder}/inputs")
    return _read_lines(spark, f"{folder}/inputs.new") if known is None else known


def _read_lines(spark: SparkSession, path: str) -> set[str] | None:
    """The lines of a text file; None if there is none."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return set(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")) - {""}
    finally:
        stream.close()


def _write_lines(spark: SparkSession, path: str, lines: set[str]) -> None:
    """Replace a text file; a stop midway leaves the old one or none."""
    jvm = spark.sparkContext._jvm
    jpath, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.new"))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(new, True)
    try:
        stream.write(bytearray("\n".join(sorted(lines)), "utf-8"))
    finally:
        stream.close()
    fs.delete(jpath, False)
    fs.rename(new, jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where one intermediate result (far smaller than the input lines)
    feeds two branches of a plan: the lines are read and shuffled once, and
    the lineage is cut, so a lost executor recomputes from the copy.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def commit_time(spark: SparkSession, path: str) -> int | None:
    """Modification time (ms) of the ``_SUCCESS`` marker of ``path``, or None."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        return None
    return int(fs.getFileStatus(marker).getModificationTime())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (from the file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())
