"""Where jobs keep the tables, checkpoints and streaming state they write.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir`` setting, so that every executor of a cluster sees
the same files and lost work can be recomputed from them.  Only a local
session without that setting gets a fresh scratch folder of its own.
"""

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up once if a local session has none."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="riskledger-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs and this version of the code.

    A rerun of the same code over the same inputs resumes its own state
    (streaming checkpoints, published tables); a changed query starts afresh
    instead of resuming a checkpoint written by a different plan.
    """
    names = [os.path.abspath(p) if "://" not in p else p for p in inputs]
    tag = hashlib.sha1("\x00".join(names + [code_fingerprint()]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/riskledger/{job}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_CODE_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """A hash of this library's source, so outputs of an older version are never reused."""
    if not _CODE_FINGERPRINT:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.sha256()
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(f for f in files if f.endswith(".py")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode() + fh.read())
        _CODE_FINGERPRINT.append(digest.hexdigest())
    return _CODE_FINGERPRINT[0]


def input_signature(spark: SparkSession, paths: list[str], *params: str) -> str:
    """A fingerprint of the files under ``paths``, parameters and code.

    Each file counts by name, size and modification time, and by its checksum
    where the storage system keeps one.  A local file counts by the time of its
    last change of any kind instead, which copying tools cannot set back.
    Listing metadata is cheap at any scale.
    """
    entries = [code_fingerprint()]
    for path in paths:
        fs, p = _fs(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}|{_content_tag(fs, st.getPath())}")
    payload = "\n".join(sorted(entries) + list(params))
    return hashlib.sha256(payload.encode()).hexdigest()


def _content_tag(fs, path) -> str:
    if fs.getUri().getScheme() == "file":
        st = os.stat(path.toUri().getPath())
        return f"{st.st_ino}-{st.st_ctime_ns}"
    checksum = fs.getFileChecksum(path)
    return checksum.toString() if checksum is not None else ""


def switch_marker(spark: SparkSession, folder: str, text: str) -> None:
    """Publish a new one-line marker in ``folder`` as a whole: it is written aside, then renamed.

    A run that stops before the rename leaves the previous marker in force.
    """
    number = max(_marker_numbers(spark, folder), default=0) + 1
    written = f"{folder}/{number:010d}.{uuid.uuid4().hex}"
    write_marker(spark, written, text)
    fs, p = _fs(spark, written)
    if not fs.rename(p, _fs(spark, f"{folder}/{number:010d}")[1]):
        raise RuntimeError(f"another run has switched {folder} meanwhile")


def latest_marker(spark: SparkSession, folder: str) -> str | None:
    """The text of the marker that :func:`switch_marker` published last, or None."""
    numbers = _marker_numbers(spark, folder)
    return read_marker(spark, f"{folder}/{max(numbers):010d}") if numbers else None


def _marker_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [int(name) for name in list_names(spark, folder) if name.isdigit()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none where it does not exist."""
    fs, p = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files under a folder."""
    fs, p = _fs(spark, folder)
    return fs.getContentSummary(p).getLength()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write (replace) a small marker file holding one line of text."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
