"""Report classification jobs: rules only, or recorded model replies with rule fallback."""

import logging

from pyspark.sql import DataFrame

from riskledger.operators.classification import classify_records, report_batch_summary, report_digest_lines
from riskledger.operators.hosted_model import ask_once, call_hosted_model, unconfigured_client
from riskledger.operators.model_replies import classify_reports_with_model
from riskledger.operators.text_model import fit_text_classifier, holdout_accuracy, holdout_split, predict_categories
from riskledger.sources.tables import write_json_records, write_table

log = logging.getLogger(__name__)


def run_classify_report_batch(reports: DataFrame, out_dir: str, fmt: str = "parquet") -> dict:
    """Classify every report with the keyword rules, write the records as JSON Lines
    (nulls written out) and as a table, then the digest lines and the batch summary.

    The saved records are read back, so the digest and summary never
    re-run the classification.
    """
    records = write_table(classify_records(reports), f"{out_dir}/classified", fmt)
    write_json_records(records.drop("report_id"), f"{out_dir}/classified_json")
    return {"classified": records} | _write_digest(records, out_dir, fmt)


def _write_digest(records: DataFrame, out_dir: str, fmt: str) -> dict:
    """Write and log the digest lines and the batch summary of saved records."""
    digest = write_table(report_digest_lines(records), f"{out_dir}/digest_lines", fmt)
    summary = write_table(report_batch_summary(records), f"{out_dir}/batch_summary", fmt)
    log.info("digest lines written: %d", digest.count())
    for row in summary.select("summary_text").collect():
        log.info("batch summary:\n%s", row.summary_text)
    return {"digest": digest, "summary": summary}


def run_classify_with_model(reports: DataFrame, replies: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Classify from recorded replies with per-report rule fallback; write the records
    as a table and as JSON Lines; return the saved records."""
    records = write_table(classify_reports_with_model(reports, replies), f"{out_dir}/classified", fmt)
    write_json_records(records.drop("report_id"), f"{out_dir}/classified_json")
    return records


def run_model_calls(reports: DataFrame, out_dir: str, client_factory=unconfigured_client, parallel_calls: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Call the hosted model for every report once and save the call log before anything reads it.

    Later steps (parsing, fallback) read the saved log, so a second action or
    a retried downstream task never calls the model again.
    """
    return write_table(call_hosted_model(reports, client_factory, parallel_calls=parallel_calls), f"{out_dir}/model_calls", fmt)


def run_live_classification(
    reports: DataFrame,
    out_dir: str,
    client_factory,
    groups: int | None = None,
    requests: DataFrame | None = None,
    fmt: str = "parquet",
    max_attempts: int = 1,
) -> dict:
    """Ask the hosted model about every report once, then classify from the saved call log.

    A report whose call or answer failed gets its record from the keyword
    rules.  Records are written as a table and as JSON Lines, with digest lines
    and a batch summary.  A run that was stopped goes on where it was: see
    :func:`riskledger.operators.hosted_model.ask_once`.  ``requests`` holds
    (report_id, incident_text) to send in place of the reports' own texts, such
    as texts with names masked.  Failed calls are repeated only where
    ``max_attempts`` allows more than one.
    """
    asked = ask_once(reports if requests is None else requests, client_factory, f"{out_dir}/call_journal", groups, max_attempts)
    calls = write_table(asked, f"{out_dir}/model_calls", fmt)
    records = run_classify_with_model(reports, calls, out_dir, fmt)
    return {"calls": calls, "classified": records} | _write_digest(records, out_dir, fmt)


def run_train_report_classifier(reports: DataFrame, labels: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Fit the text classifier, save the model, the held-out accuracy and the predictions; return the predictions."""
    train_labels, held_out = holdout_split(labels)
    training = train_labels.select("report_id", "risk_category").join(reports.select("report_id", "incident_text"), "report_id")
    model = fit_text_classifier(training)
    model.write().overwrite().save(f"{out_dir}/model")
    predictions = write_table(predict_categories(model, reports), f"{out_dir}/predictions", fmt)
    accuracy = write_table(holdout_accuracy(predictions, held_out), f"{out_dir}/holdout_accuracy", fmt)
    log.info("held-out accuracy of the report classifier: %s", accuracy.collect()[0].accuracy)
    return predictions
