"""Streaming jobs: arrival in several files, a stop and a restart, compared with batch results."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.functions.text import utc_date
from riskledger.operators.classification import classify_records
from riskledger.plans import medallion
from riskledger.sources.workspace import latest_marker
from riskledger.streaming.append import land_raw_exports, stream_classify_reports
from riskledger.streaming.batches import BatchTable
from riskledger.streaming.incremental import MonthlyGold, silver_first_records, stream_daily_export_counts, stream_gold_monthly, stream_silver_upsert


def lose_last_commit(checkpoint):
    """Simulate a stop after a batch wrote its output but before the query recorded the batch as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


def split_into_files(source_file, folder, order_col, parts):
    """Write the table as ``parts`` files in ``order_col`` order, oldest first, and return their paths."""
    table = pq.read_table(source_file).sort_by(order_col)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def arrive(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture()
def staged(scratch, sf001):
    def stage(table, order_col, parts=4):
        files = split_into_files(f"{sf001}/{table}.parquet", f"{scratch}/{table}_parts", order_col, parts)
        landing = f"{scratch}/{table}_landing"
        os.makedirs(landing)
        return files, landing

    return stage


def rows_of(df):
    return sorted(df.collect(), key=str)


def test_land_raw_exports_exactly_once_across_restart(spark, staged, scratch, sf001):
    files, landing = staged("raw_incidents", "_seq")
    arrive(files, landing, 2)
    land_raw_exports(spark, landing, f"{scratch}/bronze", f"{scratch}/ck", max_files_per_trigger=1)
    arrive(files, landing, 4)
    bronze = land_raw_exports(spark, landing, f"{scratch}/bronze", f"{scratch}/ck", max_files_per_trigger=1)
    bronze = land_raw_exports(spark, landing, f"{scratch}/bronze", f"{scratch}/ck", max_files_per_trigger=1)
    source = jobs.raw_export(spark, sf001)
    assert bronze.count() == source.count()
    assert bronze.exceptAll(source).count() == 0 and source.exceptAll(bronze).count() == 0


def test_stream_classify_equals_batch(spark, staged, scratch, sf001):
    files, landing = staged("incident_reports", "submitted_at", parts=3)
    arrive(files, landing, 1)
    stream_classify_reports(spark, landing, f"{scratch}/out", f"{scratch}/ck", 1)
    arrive(files, landing, 3)
    out = stream_classify_reports(spark, landing, f"{scratch}/out", f"{scratch}/ck", 1)
    batch = classify_records(jobs.incident_reports(spark, sf001))
    assert out.count() == batch.count() == out.select("report_id").distinct().count()
    assert out.exceptAll(batch.select(*out.columns)).count() == 0


def test_stream_silver_upsert_equals_first_records(spark, staged, scratch, sf001):
    files, landing = staged("incident_records", "_seq")
    arrive(files, landing, 2)
    stream_silver_upsert(spark, landing, f"{scratch}/silver", 1)
    arrive(files, landing, 4)
    out = stream_silver_upsert(spark, landing, f"{scratch}/silver", 1)
    batch = silver_first_records(jobs.records(spark, sf001))
    assert out.count() == batch.count() == out.select("incident_id").distinct().count()
    assert out.exceptAll(batch.select(*out.columns)).count() == 0


def test_stream_gold_monthly_matches_batch_gold(spark, staged, scratch, sf001):
    files, landing = staged("incident_records", "_seq")
    arrive(files, landing, 3)
    stream_gold_monthly(spark, landing, f"{scratch}/gold", 1)
    arrive(files, landing, 4)
    out = {(r.month, r.risk_category): r for r in stream_gold_monthly(spark, landing, f"{scratch}/gold", 1).collect()}
    silver = medallion.silver_rows(jobs.records(spark, sf001))
    batch = {(r.month, r.risk_category): r for r in medallion.gold_monthly_risk_summary(silver).collect()}
    filled = {
        (r.month, r.risk_category): r.n
        for r in medallion.silver_rows(jobs.records(spark, sf001), with_audit=True)
        .groupBy("month", "risk_category")
        .agg(F.count_if("imputed").alias("n"))
        .collect()
    }
    assert out.keys() == batch.keys()
    for k, b in batch.items():
        o = out[k]
        assert (o.incident_count, o.avg_severity_score) == (b.incident_count, b.avg_severity_score)
        if filled[k] == 0:
            assert o.total_impact_eur == b.total_impact_eur
        else:
            assert abs(o.total_impact_eur - b.total_impact_eur) <= 0.1 * abs(b.total_impact_eur)


def test_gold_stream_keeps_the_first_record_in_any_order(spark, scratch, data_root):
    odd = f"{data_root}/odd"
    files = split_into_files(f"{odd}/incident_records.parquet", f"{scratch}/parts", "_seq", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for name in reversed(files):  # the highest _seq values arrive first
        arrive([name], landing, 1)
        out = stream_gold_monthly(spark, landing, f"{scratch}/gold", 1)
    got = {(r.month, r.risk_category): (r.incident_count, r.avg_severity_score) for r in out.collect()}
    silver = medallion.silver_rows(jobs.records(spark, odd))
    assert got == {(r.month, r.risk_category): (r.incident_count, r.avg_severity_score) for r in medallion.gold_monthly_risk_summary(silver).collect()}


def test_stream_daily_counts_match_batch(spark, staged, scratch, sf001):
    # Files arrive in export order, so later files repeat incidents and _seq values of earlier ones.
    files, landing = staged("raw_incidents", "exported_at")
    arrive(files, landing, 1)
    stream_daily_export_counts(spark, landing, f"{scratch}/counts", 1)
    arrive(files, landing, 4)
    out = rows_of(stream_daily_export_counts(spark, landing, f"{scratch}/counts", 1))
    raw = jobs.raw_export(spark, sf001)
    batch = rows_of(
        raw.groupBy(utc_date("exported_at").alias("export_date")).agg(
            F.countDistinct("_seq").alias("rows"), F.countDistinct("incident_id").alias("incidents")
        )
    )
    assert out == batch


def test_replayed_batches_change_nothing(spark, sf001, scratch):
    """A batch processed again after a restart (its commit lost) rewrites only its own partitions."""
    records = silver_first_records(jobs.records(spark, sf001)).withColumn("arrived", F.lit(None).cast("timestamp"))
    high, others = records.where("severity = 'High'"), records.where("severity <> 'High'")
    earlier = high.withColumn("_seq", F.col("_seq") - 1_000_000).withColumn("month", F.lit("2001-01"))  # turn up late

    gold = MonthlyGold(f"{scratch}/gold")
    batches = [(high, False), (others, False), (earlier, True)]
    for i, (rows, replaces) in enumerate(batches):
        gold.add_amounts(rows, i)
        gold.add_first_records(rows.withColumn("replaces", F.lit(replaces)), i)
    once = rows_of(gold.publish(spark))
    gold.add_amounts(earlier, 2)
    gold.add_first_records(earlier.withColumn("replaces", F.lit(True)), 2)
    assert rows_of(gold.publish(spark)) == once
    counts = {r.month: r.n for r in gold.publish(spark).groupBy("month").agg(F.sum("incident_count").alias("n")).collect()}
    assert counts["2001-01"] == high.count() and sum(counts.values()) == high.count() + others.count()


@pytest.mark.parametrize("job", ["land", "silver", "gold", "counts"])
def test_restart_after_an_uncommitted_batch(spark, staged, scratch, sf001, job):
    table, order = ("incident_records", "_seq") if job in ("silver", "gold") else ("raw_incidents", "_seq")
    files, landing = staged(table, order, parts=3)
    out = f"{scratch}/{job}"

    def run():
        if job == "land":
            return land_raw_exports(spark, landing, f"{out}/bronze", f"{out}/checkpoint", 1)
        if job == "silver":
            return stream_silver_upsert(spark, landing, out, 1)
        if job == "gold":
            return stream_gold_monthly(spark, landing, out, 1)
        return stream_daily_export_counts(spark, landing, out, 1)

    arrive(files, landing, 2)
    run()
    assert lose_last_commit(f"{out}/checkpoint") == 1
    arrive(files, landing, 3)
    replayed = rows_of(run())

    clean_out = f"{scratch}/{job}_clean"
    out, first_out = clean_out, out
    clean = rows_of(run())
    assert replayed == clean


def test_many_small_batches_equal_the_batch_result_after_merging(spark, scratch, data_root, monkeypatch):
    monkeypatch.setattr(BatchTable.__init__, "__defaults__", (None, 3))
    odd = f"{data_root}/odd"
    results = {}
    for table, order in (("incident_records", "_seq"), ("raw_incidents", "exported_at")):
        files = split_into_files(f"{odd}/{table}.parquet", f"{scratch}/{table}_parts", order, 8)
        os.makedirs(f"{scratch}/{table}")
        arrive(files, f"{scratch}/{table}", 8)
    for job, table in ((stream_silver_upsert, "incident_records"), (stream_gold_monthly, "incident_records"), (stream_daily_export_counts, "raw_incidents")):
        results[job] = job(spark, f"{scratch}/{table}", f"{scratch}/{job.__name__}", 1)
    for job, ledger in ((stream_silver_upsert, "silver"), (stream_gold_monthly, "gold_deltas"), (stream_gold_monthly, "amount_sketches"), (stream_daily_export_counts, "count_updates")):
        assert latest_marker(spark, f"{scratch}/{job.__name__}/{ledger}-merged/current").startswith("6 ")
    records, raw = jobs.records(spark, odd), jobs.raw_export(spark, odd)
    silver = silver_first_records(records)
    assert rows_of(results[stream_silver_upsert]) == rows_of(silver.select(*results[stream_silver_upsert].columns))
    gold = medallion.gold_monthly_risk_summary(medallion.silver_rows(records))
    columns = ["month", "risk_category", "incident_count", "avg_severity_score"]
    assert rows_of(results[stream_gold_monthly].select(*columns)) == rows_of(gold.select(*columns))
    counts = raw.groupBy(utc_date("exported_at").alias("export_date")).agg(F.countDistinct("_seq").alias("rows"), F.countDistinct("incident_id").alias("incidents"))
    assert rows_of(results[stream_daily_export_counts]) == rows_of(counts)


def test_streams_on_the_odd_tables_equal_batch(spark, scratch, data_root):
    odd = f"{data_root}/odd"
    files = split_into_files(f"{odd}/incident_records.parquet", f"{scratch}/parts", "_seq", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    arrive(files, landing, 1)
    stream_silver_upsert(spark, landing, f"{scratch}/silver", 1)
    arrive(files, landing, 3)
    out = stream_silver_upsert(spark, landing, f"{scratch}/silver", 1)
    batch = silver_first_records(jobs.records(spark, odd))
    assert out.count() == batch.count()
    assert out.exceptAll(batch.select(*out.columns)).count() == 0

    raw_files = split_into_files(f"{odd}/raw_incidents.parquet", f"{scratch}/raw_parts", "exported_at", 3)
    raw_landing = f"{scratch}/raw_landing"
    os.makedirs(raw_landing)
    arrive(raw_files, raw_landing, 3)
    counts = rows_of(stream_daily_export_counts(spark, raw_landing, f"{scratch}/counts", 1))
    raw = jobs.raw_export(spark, odd)
    want = rows_of(
        raw.groupBy(utc_date("exported_at").alias("export_date")).agg(
            F.countDistinct("_seq").alias("rows"), F.countDistinct("incident_id").alias("incidents")
        )
    )
    assert counts == want
