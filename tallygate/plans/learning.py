"""Jobs that train a model on historical decisions, save it, and score later cases with the saved model."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import literal
from tallygate.operators import suggestions
from tallygate.operators.invoices.matching import classify
from tallygate.plans._inputs import load_matches
from tallygate.session import materialize
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table

REVIEW_CUTOFF = date(2023, 11, 1)
TICKET_CUTOFF = datetime(2024, 3, 21, tzinfo=UTC)


def predict_review_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = REVIEW_CUTOFF,
) -> DataFrame:
    """Train on the reviews of invoices before `cutoff` and predict a decision for later unresolved lines."""
    classified = classify(load_matches(spark, data_dir))
    examples = suggestions.build_review_examples(
        classified, read_table(spark, data_dir, "run_events"), cutoff
    )
    return _train_and_score(
        examples, suggestions.REVIEW_DECISIONS[0], OutputFolder(spark, out_dir)
    )


def classify_ticket_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TICKET_CUTOFF,
) -> DataFrame:
    """Train on tickets triaged before `cutoff` and predict the operation of later tickets from their text."""
    examples = suggestions.build_ticket_examples(
        read_table(spark, data_dir, "tickets"), cutoff
    )
    return _train_and_score(
        examples, suggestions.UNRELATED, OutputFolder(spark, out_dir)
    )


def _train_and_score(
    examples: DataFrame, default_label: str, out: OutputFolder
) -> DataFrame:
    examples = materialize(examples)
    model_path = out.path(f"models/{uuid.uuid4().hex}")
    suggestions.train(examples, default_label).save(model_path)
    predictions = out.save(
        "predictions", suggestions.predict(PipelineModel.load(model_path), examples)
    )
    out.save(
        "accuracy",
        suggestions.accuracy(predictions).selectExpr(
            "*", f"{literal(model_path)} AS model_path"
        ),
    )
    return predictions
