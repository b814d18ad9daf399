"""CSV blocks, appended reports, month ends, versions and lineage: laws, reruns and stops."""

import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.operators.classification import classify_records
from riskledger.operators.hosted_model import ask_once
from riskledger.operators.month_ends import month_end_backlog
from riskledger.operators.reports import gold_monthly_summary
from riskledger.plans import fact_append, lineage, medallion
from riskledger.plans.classifier import run_live_classification
from riskledger.plans.etl import build_fact
from riskledger.sources.tables import read_table, write_table


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def small_blocks(spark):
    """Files are cut every 20,000 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_appended_reports_come_once_and_leave_both_tables_consistent(spark, sf0001, scratch, monkeypatch):
    reports, links = jobs.incident_reports(spark, sf0001), read_table(spark, sf0001, "report_incidents")
    fact = build_fact(jobs.raw_export(spark, sf0001), jobs.AS_OF)
    write_table(fact, f"{scratch}/fact", partition_by=["month"])
    write_table(gold_monthly_summary(fact), f"{scratch}/gold")

    def append(some):
        return fact_append.append_reported_incidents(some, links, f"{scratch}/fact", f"{scratch}/gold", f"{scratch}/out", jobs.AS_OF)

    def fail(*_):
        raise OSError("made-up stop before the tables are switched")

    half = reports.where("report_id % 2 = 0")
    with monkeypatch.context() as stop:
        stop.setattr(fact_append, "switch_marker", fail)
        with pytest.raises(OSError):
            append(half)
    monkeypatch.setattr(fact_append, "MERGE_EVERY", 2)
    assert append(reports.where("false"))["fact"].count() == fact.count()  # the stopped run left nothing
    append(half)
    tables = append(reports)
    again = append(reports)
    assert again["added"].count() == 0 and rows_of(again["fact"]) == rows_of(tables["fact"])
    assert rows_of(again["gold"]) == rows_of(gold_monthly_summary(again["fact"]))
    assert rows_of(again["fact"].where("report_id IS NULL").drop("report_id")) == rows_of(fact)

    known = {r[0] for r in fact.select("incident_id").collect()}
    sent = {r["report_id"]: r["submitted_at"] for r in reports.collect()}
    rules = {r["report_id"]: r for r in classify_records(reports).collect()}
    found, first = {}, [r for r in links.collect() if r["date_occurred"] and r["report_id"] in sent and r["incident_id"] not in known]
    for r in sorted(first, key=lambda r: (r["report_id"] % 2, sent[r["report_id"]], r["report_id"])):  # even reports came first
        found.setdefault(r["incident_id"], r)
    added = {r["incident_id"]: r for r in again["fact"].where("report_id IS NOT NULL").collect()}
    assert len(added) > 20 and {i: r["report_id"] for i, r in added.items()} == {i: r["report_id"] for i, r in found.items()}
    for i, r in added.items():
        record = rules[r["report_id"]]
        assert (r["date_occurred"], r["date_reported"]) == (found[i]["date_occurred"], sent[r["report_id"]].date())
        assert (r["description"], r["severity"], r["financial_impact_eur"], r["control_failure"]) == (record["incident_text"], record["severity"], record["estimated_financial_impact_eur"], False)
        assert r["status"] is None and r["age_days"] > 0


def test_later_exports_leave_earlier_month_ends_alone(spark, odd_dir):
    raw = jobs.raw_export(spark, odd_dir)
    whole, early = month_end_backlog(raw), month_end_backlog(raw.where("exported_at < '2025-06-01'"))
    assert early.count() > 10
    assert rows_of(early) == rows_of(whole.where("month_end < '2025-06-01'"))


def test_versions_of_one_incident_are_compared_across_ranges(spark, odd_dir, scratch):
    raw = jobs.raw_export(spark, odd_dir)
    largest = raw.groupBy("incident_id").count().orderBy(F.desc("count")).first()
    few = lineage.export_version_changes(raw, f"{scratch}/few", ranges=1)
    many = lineage.export_version_changes(raw, f"{scratch}/many", ranges=40)
    assert rows_of(few) == rows_of(many) and few.count() > 50
    spread = spark.read.parquet(f"{scratch}/many/ordered_versions").where(F.col("incident_id") == largest["incident_id"])
    assert spread.select("_range").distinct().count() > 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_traced_records_add_up_to_gold(spark, data_root, scratch, folder):
    records = jobs.records(spark, f"{data_root}/{folder}")
    traced = lineage.trace_records_to_gold(records, scratch).cache()
    gold = medallion.gold_monthly_risk_summary(medallion.silver_rows(records))
    assert rows_of(traced.where("counted").groupBy("month", "risk_category").agg(F.count("*").alias("incident_count"))) == rows_of(gold.select("month", "risk_category", "incident_count"))
    assert traced.count() == records.count()
    assert traced.where("counted").count() == records.select("incident_id").distinct().count()
    assert traced.where("NOT counted AND (size(changes) > 0 OR month IS NOT NULL OR risk_category IS NOT NULL)").count() == 0
    audit = medallion.silver_audit(records).first()
    changes = Counter(c for r in traced.collect() for c in r["changes"])
    assert (changes["region"], changes["financial_impact_eur"]) == (audit["regions_changed"], audit["amounts_filled"])


class CountingModel:
    """A stand-in for a hosted model, made up for the test: it notes every call in a folder and stops its task once."""

    provider = "test_stub"

    def __init__(self, folder):
        self.folder = folder

    def complete(self, system_prompt, text):
        if text == "stop" and not os.path.exists(f"{self.folder}/stopped"):
            open(f"{self.folder}/stopped", "w").close()
            raise SystemExit("made-up loss of the worker")
        open(f"{self.folder}/{text}-{uuid.uuid4().hex}.call", "w").close()
        if text == "refuse":
            raise TimeoutError("made-up refusal")
        return "{}" if text == "stop" else '{"severity": "Low"}'


def test_a_stopped_task_asks_about_no_report_twice(spark, scratch):
    texts = [f"report {i}" for i in range(40)] + ["stop", "refuse"]
    reports = spark.createDataFrame(list(enumerate(texts)), "report_id long, incident_text string")
    os.makedirs(f"{scratch}/calls")
    folder = f"{scratch}/calls"
    with pytest.raises(Exception, match="made-up loss|Python worker|SystemExit"):  # a local session does not start tasks again
        ask_once(reports, lambda: CountingModel(folder), f"{scratch}/out/call_journal", groups=2).collect()
    tables = run_live_classification(reports, f"{scratch}/out", lambda: CountingModel(folder), groups=2)
    calls = Counter(os.path.basename(p).rsplit("-", 1)[0] for p in glob.glob(f"{folder}/*.call"))
    assert calls == Counter(texts)
    assert tables["calls"].count() == len(texts) and tables["digest"].count() == len(texts)
    modes = {r["incident_text"]: r["mode"] for r in tables["classified"].collect()}
    assert modes["refuse"] == "mock" and modes["report 7"] == "live"
