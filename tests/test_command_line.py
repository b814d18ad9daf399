"""The jobs that take a CSV export, a JSON file or a text from the command line."""

import json

import pytest

from riskledger import jobs
from riskledger.__main__ import main


class OddLengthClient:
    """A stand-in for a hosted model, made up for the test: it answers texts of odd length only."""

    provider = "test_stub"

    def complete(self, system_prompt, text):
        if len(text) % 2 == 0:
            raise TimeoutError("made-up timeout")
        return '{"risk_category": "External Fraud", "severity": "Low"}'


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    """The command runs in the tests' session and leaves its settings alone."""
    monkeypatch.setattr("riskledger.__main__.build_session", lambda name: spark)


def test_classifying_with_a_live_model_falls_back_to_the_rules(spark, scratch):
    texts = ["Phishing mail opened.", "Phishing mail opened", "Server outage"]  # made up for the test
    with open(f"{scratch}/reports.json", "w", encoding="utf-8") as f:
        json.dump(texts, f)
    main(["classify-json", f"{scratch}/reports.json", "--out", f"{scratch}/out", "--client", "test_command_line:OddLengthClient"])
    modes = {r.report_id: r.mode for r in spark.read.parquet(f"{scratch}/out/classified").collect()}
    assert modes == {i: "live" if len(t) % 2 else "mock" for i, t in enumerate(texts)}
    assert spark.read.parquet(f"{scratch}/out/model_calls").count() > len(texts)


def test_classifying_one_text(spark, capsys):
    main(["classify-text", "Phishing mail opened by a teller."])
    shown = capsys.readouterr().out
    assert "Phishing mail opened by a teller." in shown and shown.endswith("classify-text: 1 rows\n")
