"""Steps whose memory and spilling must not grow with the input: first rows, ordered writes and the journal of model calls."""

import glob
import json
import tracemalloc

import pytest
from pyspark.sql import functions as F

from riskledger.operators.cleaning import first_of_wide_rows, first_per_key
from riskledger.operators.hosted_model import _Journal, ask_once
from riskledger.plans.etl import build_fact
from riskledger.schemas import RAW_EXPORT_SCHEMA
from riskledger.sources import tables


def keyed_rows(spark):
    """Made up for the test: a third of the rows have no key, a third share one, and every number comes five times."""
    i = F.col("id")
    key = F.when(i % 3 == 0, None).when(i % 3 == 1, "often").otherwise((i / 4).cast("int").cast("string"))
    return spark.range(9000).select(key.alias("incident_id"), (9000 - i / 5).cast("int").alias("_seq"), F.lit("text").alias("description"))


def test_first_rows_are_those_of_first_per_key(spark):
    rows = keyed_rows(spark)
    found, expected = first_of_wide_rows(rows, 5), first_per_key(rows)
    assert found.count() == expected.count() == rows.select("incident_id").distinct().count()
    assert found.exceptAll(expected).isEmpty()


def test_rows_are_not_sorted_before_they_are_dealt_out_by_incident(spark):
    raw = spark.createDataFrame([], RAW_EXPORT_SCHEMA)
    plan = build_fact(raw, "2026-12-31")._jdf.queryExecution().executedPlan().toString()
    before_the_shuffle = plan[plan.index("REPARTITION_BY_NUM") :]
    assert "Sort [" in plan and "Sort [" not in before_the_shuffle


def test_frequent_incidents_are_cut_before_they_are_dealt_out(spark):
    rows = keyed_rows(spark).where("incident_id = 'often'").withColumn("_seq", F.monotonically_increasing_id())
    dealt = []

    def note(df, *args, original=type(rows).repartition):
        dealt.append(df.count())
        return original(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(rows), "repartition", note)
        assert first_of_wide_rows(rows, 5).count() == 1
    assert dealt == [1]


def test_ordered_ranges_stay_small(spark, monkeypatch):
    monkeypatch.setattr(tables, "SORTED_ROWS", 100)
    rows = spark.range(3000).select((F.col("id") * 7 % 3000).alias("n"), F.lit("x").alias("text"))
    ordered = tables.in_order(rows, "n")
    parts = ordered.select("n", F.spark_partition_id().alias("part")).collect()
    assert [r["n"] for r in parts] == list(range(3000))
    assert max(sum(r["part"] == p for r in parts) for p in {r["part"] for r in parts}) < 300


def test_partitioned_tables_are_written_without_sorting_and_settings_return(spark, scratch, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    writer = type(spark.range(1).write)
    save = writer.save
    monkeypatch.setattr(writer, "save", lambda self, *args: (seen.append(int(spark.conf.get(setting))), save(self, *args)))
    rows = spark.range(500).select("id", (F.col("id") % 70).cast("string").alias("month"))
    back = tables.write_table(rows, f"{scratch}/table", partition_by=["month"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert seen[0] > 0 and spark.conf.get(setting) == before


class Agreeable:
    """A stand-in for a hosted model, made up for the test."""

    provider = "test_stub"

    def complete(self, system_prompt, text):
        return "{}"


def test_calls_are_journalled_in_the_order_of_reports(spark, scratch):
    reports = spark.createDataFrame([(i * 37 % 400, "made-up text") for i in range(400)], "report_id long, incident_text string")
    assert ask_once(reports, Agreeable, f"{scratch}/journal", groups=2).count() == 400
    for path in glob.glob(f"{scratch}/journal/*/*"):
        with open(path, encoding="utf-8") as lines:
            ids = [json.loads(line)["report_id"] for line in lines]
        assert len(ids) > 100 and ids == sorted(ids)


def test_earlier_answers_are_not_held_in_memory(scratch):
    for first in (0, 1):  # two runs, each with every other report
        log = _Journal(f"{scratch}/journal")
        for report_id in range(first, 10_000, 2):
            log.add({"report_id": report_id, "attempt": 1, "reply_text": "x" * 2000, "error": None})
        log.close()
    tracemalloc.start()
    log = _Journal(f"{scratch}/journal")
    assert all(len(log.answers(report_id)) == 1 for report_id in range(10_000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000
