"""Calls to a hosted language model, one client per partition.

The model call is the only step that needs a Python worker: reports are
streamed to it in Arrow batches by ``mapInPandas``.  The caller supplies a
``client_factory`` (run once per partition on the executor, so credentials
never enter the query plan) returning an object with ``provider`` and
``complete(system_prompt, text) -> str``.  A failed call is retried once;
each attempt is logged as a row, with the reply or the error.
"""

import heapq
import io
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from riskledger.schemas import REPLY_LOG_SCHEMA
from riskledger.vocab import SYSTEM_PROMPT


# Ship this module's code with each task, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnconfiguredClient:
    """A client that fails every call: no hosted model is set up."""

    provider = "unconfigured"

    def complete(self, system_prompt: str, text: str) -> str:
        raise RuntimeError("no hosted model configured")


def unconfigured_client() -> UnconfiguredClient:
    return UnconfiguredClient()


def _attempt(client, text: str, attempt: int) -> dict:
    start = time.monotonic()
    try:
        reply, error = client.complete(SYSTEM_PROMPT, text if text is not None else ""), None
    except Exception as exc:
        reply, error = None, f"{type(exc).__name__}: {exc}"
    return {
        "attempt": attempt,
        "provider": getattr(client, "provider", "unknown"),
        "latency_ms": int((time.monotonic() - start) * 1000),
        "reply_text": reply,
        "error": error,
    }


def _call(client, text: str, max_attempts: int) -> list[dict]:
    log = []
    while not log or (log[-1]["error"] is not None and len(log) < max_attempts):
        log.append(_attempt(client, text, len(log) + 1))
    return log


def call_hosted_model(
    reports: DataFrame,
    client_factory: Callable[[], object] = unconfigured_client,
    max_attempts: int = 2,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Send every report's text with the fixed classification prompt; one log row per attempt.

    Output columns follow the reply log: report_id, attempt, provider,
    latency_ms, reply_text (null when the call failed) and error.
    ``parallel_calls`` caps the number of partitions calling at once (a
    provider's rate limit); calls cost money and do not repeat exactly, so
    save the log before parsing it rather than recomputing it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            rows = []
            for report_id, text in zip(batch["report_id"], batch["incident_text"]):
                for entry in _call(client, text, max_attempts):
                    rows.append({"report_id": int(report_id), **entry})
            out = pd.DataFrame(rows, columns=[f.name for f in REPLY_LOG_SCHEMA.fields])
            yield out.astype({"report_id": "int64", "attempt": "int32", "latency_ms": "int64"})

    texts = reports.select("report_id", "incident_text")
    if parallel_calls:
        texts = texts.repartition(parallel_calls)
    return texts.mapInPandas(run, REPLY_LOG_SCHEMA)


class _Journal:
    """What one group of calls has answered so far, a line for each call, kept across attempts of the task.

    Lines are flushed one by one, so the folder's file system must keep what
    was flushed when a writer dies, as local, network and HDFS folders do.
    Every file is in the order of report ids, so answers are read along with
    the requests and never held all at once.
    """

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1))
        self.files.create_dir(self.folder, recursive=True)
        self.stream = None
        found = self.files.get_file_info(fs.FileSelector(self.folder))
        self.earlier = heapq.merge(*(self._entries(file.path) for file in found), key=lambda entry: entry["report_id"])
        self.next = next(self.earlier, None)

    def _entries(self, path: str) -> Iterator[dict]:
        with self.files.open_input_stream(path) as stream:
            for line in io.BufferedReader(stream):
                if line.endswith(b"\n"):  # a line without an end was cut off
                    yield json.loads(line)

    def answers(self, report_id: int) -> list[dict]:
        """The logged attempts for a report; ask for reports in ascending order."""
        found = {}
        while self.next is not None and self.next["report_id"] <= report_id:
            if self.next["report_id"] == report_id:
                found.setdefault(self.next["attempt"], self.next)
            self.next = next(self.earlier, None)
        return [found[attempt] for attempt in sorted(found)]

    def add(self, entry: dict) -> None:
        if self.stream is None:
            self.stream = self.files.open_output_stream(f"{self.folder}/{uuid.uuid4().hex}", buffer_size=0)
        self.stream.write(json.dumps(entry).encode() + b"\n")
        self.stream.flush()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


def ask_once(
    requests: DataFrame, client_factory: Callable[[], object], journal: str, groups: int | None = None, max_attempts: int = 1
) -> DataFrame:
    """Ask the hosted model about every request exactly once; one log row for each call.

    Answers and errors go to ``journal``, a folder that all executors share,
    before the next call is made.  A task that is started again, or a later run
    with the same journal and ``groups``, takes from there what was answered
    and asks only the rest.  Speculative execution would run a task twice at
    the same time and should be off.  ``groups`` is the number of tasks, and so
    of calls at once (by default the session's shuffle partitions).  Failed
    calls are repeated only where ``max_attempts`` allows more than one.
    """
    groups = groups or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log = _Journal(f"{journal}/{groups}-{TaskContext.get().partitionId()}")
        client, last, calls = None, None, []
        try:
            for batch in batches:
                rows = []
                for report_id, text in zip(batch["report_id"].tolist(), batch["incident_text"], strict=True):
                    if report_id != last:
                        last, calls = report_id, log.answers(report_id)
                    while not calls or (calls[-1]["error"] is not None and len(calls) < max_attempts):
                        client = client or client_factory()
                        calls.append({"report_id": report_id, **_attempt(client, text, len(calls) + 1)})
                        log.add(calls[-1])
                    rows.extend(calls)
                out = pd.DataFrame(rows, columns=[f.name for f in REPLY_LOG_SCHEMA.fields])
                yield out.astype({"report_id": "int64", "attempt": "int32", "latency_ms": "int64"})
        finally:
            log.close()

    in_order = requests.select("report_id", "incident_text").repartition(groups, "report_id").sortWithinPartitions("report_id")
    return in_order.mapInPandas(run, REPLY_LOG_SCHEMA)
