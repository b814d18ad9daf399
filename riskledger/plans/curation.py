"""Curation jobs over the raw export: quarantine of invalid rows and the current-state table."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.history import RAW_COLUMNS, merge_current_state
from riskledger.operators.quality import quarantine_reasons, reason_counts
from riskledger.sources.tables import write_table
from riskledger.sources.workspace import latest_marker, stored_bytes, switch_marker

log = logging.getLogger(__name__)


def run_quarantine(raw: DataFrame, out_dir: str, fmt: str = "parquet") -> dict:
    """Write accepted rows and failing rows with their reasons apart; write and log the row count per reason.

    Every row is checked and written once, to partition ``accepted=true`` or
    ``accepted=false`` of the table ``checked``.
    """
    checked = quarantine_reasons(raw).withColumn("accepted", F.size("reasons") == 0)
    checked.write.mode("overwrite").format(fmt).partitionBy("accepted").save(f"{out_dir}/checked")
    written = raw.sparkSession.read.format(fmt).schema(checked.schema).load(f"{out_dir}/checked")
    quarantined = written.where(~F.col("accepted")).drop("accepted")
    counts = write_table(reason_counts(quarantined), f"{out_dir}/reason_counts", fmt)
    for row in counts.collect():
        log.info("quarantined for %s: %d rows", row.reason, row.rows)
    return {"accepted": written.where("accepted").drop("accepted", "reasons"), "quarantine": quarantined, "counts": counts}


#: Share of the merged table's bytes that later batches may reach before they are merged into it.
MERGE_AT = 0.25


def run_current_state_upsert(batch: DataFrame, out_dir: str, fmt: str = "parquet", merge_at: float = MERGE_AT) -> DataFrame:
    """Upsert a batch of export rows into the current-state table under ``out_dir``; return the table.

    A batch is written as it is, so it costs what it holds and not what the
    table holds.  Readers merge it with the table (later export wins).  When
    the batches since the last merge come to ``merge_at`` of the table, a new
    table and its (incident_id, _seq) ledger of versions are written.  A small
    marker, which names the folders in force, is switched last: a run stopped
    at any point leaves the earlier state whole, and the batch can be merged
    again.  Replaced folders stay on disk for readers that still use them.
    """
    spark = batch.sparkSession
    found = json.loads(latest_marker(spark, f"{out_dir}/_state") or '{"merged": null, "batches": []}')
    folder = f"{out_dir}/{uuid.uuid4().hex}"
    if found["merged"]:
        if write_table(batch.select(*RAW_COLUMNS), f"{folder}/batch", fmt).isEmpty():
            return _read_state(spark, found, fmt)[0]
        found["batches"].append(f"{folder}/batch")
        state, seen = _read_state(spark, found, fmt)
        due = sum(stored_bytes(spark, b) for b in found["batches"]) > merge_at * stored_bytes(spark, found["merged"])
    else:
        state, seen = merge_current_state(None, None, batch)
        due = True
    if due:
        write_table(state, f"{folder}/merged/current_state", fmt)
        write_table(seen, f"{folder}/merged/versions_seen", fmt)
        found = {"merged": f"{folder}/merged", "batches": []}
    switch_marker(spark, f"{out_dir}/_state", json.dumps(found))
    return _read_state(spark, found, fmt)[0]


def _read_state(spark: SparkSession, found: dict, fmt: str) -> tuple[DataFrame, DataFrame]:
    """The current state and its ledger of versions.

    Only incidents of unmerged batches are grouped again; the others come
    straight from the merged table.
    """
    state, seen = (spark.read.format(fmt).load(f"{found['merged']}/{t}") for t in ("current_state", "versions_seen"))
    if not found["batches"]:
        return state, seen
    batches = spark.read.format(fmt).load(found["batches"])
    touched = batches.select("incident_id").distinct()
    changed, changed_seen = merge_current_state(*(t.join(touched, "incident_id", "left_semi") for t in (state, seen)), batches)
    return tuple(old.join(touched, "incident_id", "left_anti").unionByName(new) for old, new in ((state, changed), (seen, changed_seen)))
