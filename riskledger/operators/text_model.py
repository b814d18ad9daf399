"""A learned event-type classifier for report texts (Spark ML).

Features are hashed counts of lower-cased word tokens, word pairs, and the
tokens of the report's first sentence (marked apart, since the opening
sentence usually names the incident).  A multinomial naive Bayes model is
fitted on reviewer labels in one distributed aggregation pass; scoring is a
projection.  The prediction depends only on the text, so identical texts get
identical predictions, and null or empty text still gets one of the seven
event types (the class prior decides).
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.vocab import BASEL_CATEGORIES

log = logging.getLogger(__name__)

_SPLIT = r"(?U)[^\p{L}\p{N}]+"
_SENTENCE_END = r"(?U)(?<=[.!?])\s+|\n"


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPLIT), lambda t: t != "")


def text_features(df: DataFrame, text_col: str = "incident_text") -> DataFrame:
    """Add ``_terms``: tokens, adjacent token pairs and first-sentence tokens of the text."""
    words = _tokens(F.col(text_col))
    lead = F.transform(
        _tokens(F.element_at(F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), _SENTENCE_END), 1)),
        lambda t: F.concat(F.lit("^"), t),
    )
    with_words = df.withColumn("_w", words)
    pairs = F.when(
        F.size("_w") > 1,
        F.transform(F.slice("_w", 1, F.size("_w") - 1), lambda x, i: F.concat(x, F.lit(" "), F.element_at("_w", i + 2))),
    ).otherwise(F.array().cast("array<string>"))
    return with_words.withColumn("_terms", F.concat("_w", pairs, lead)).drop("_w")


def _label_index() -> Column:
    lookup = F.create_map(*[x for i, c in enumerate(BASEL_CATEGORIES) for x in (F.lit(c), F.lit(float(i)))])
    return F.try_element_at(lookup, F.col("risk_category"))


def _category_of(prediction: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in BASEL_CATEGORIES]), prediction.cast("int") + 1)


def fit_text_classifier(training: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.1) -> PipelineModel:
    """Fit the pipeline on (incident_text, risk_category) rows; categories outside the seven are skipped."""
    rows = text_features(training).withColumn("label", _label_index()).where(F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=smoothing),
        ]
    )
    return pipeline.fit(rows)


def predict_categories(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """(report_id, predicted_category) for every report."""
    scored = model.transform(text_features(reports.select("report_id", "incident_text")))
    return scored.select("report_id", _category_of(F.col("prediction")).alias("predicted_category"))


def holdout_split(labels: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) label rows: reports whose id mod ``modulus`` is 0 are held out."""
    held = F.pmod(F.col("report_id"), F.lit(modulus)) == 0
    return labels.where(~held), labels.where(held)


def holdout_accuracy(predictions: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row: held-out label rows and the share whose category equals the prediction."""
    joined = held_out.select("report_id", "risk_category").join(predictions, "report_id")
    return joined.agg(
        F.count(F.lit(1)).alias("labels"),
        F.try_divide(F.count_if(F.col("risk_category") == F.col("predicted_category")), F.count(F.lit(1))).cast("double").alias("accuracy"),
    )


def train_report_classifier(reports: DataFrame, labels: DataFrame, modulus: int = 5) -> tuple[DataFrame, float | None]:
    """Fit on non-held-out labels and predict every report; return (predictions, held-out accuracy)."""
    train_labels, held_out = holdout_split(labels, modulus)
    training = train_labels.select("report_id", "risk_category").join(reports.select("report_id", "incident_text"), "report_id")
    model = fit_text_classifier(training)
    predictions = predict_categories(model, reports)
    accuracy = holdout_accuracy(predictions, held_out).collect()[0].accuracy
    log.info("held-out accuracy of the report classifier: %s", accuracy)
    return predictions, accuracy
