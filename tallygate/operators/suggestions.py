"""Suggestion models trained on past human decisions. Suggestions are advisory and never change or authorize anything.

Both models use naive Bayes with feature hashing, which covers all tokens without building a vocabulary. Training is a
single counting pass, scoring needs no shuffle, and results are deterministic.
The train/test split is time-based, so measured accuracy reflects production use.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallygate.functions.sql import holds, literal, to_named_columns, is_in
from tallygate.operators.invoices.investigation import last_reviews
from tallygate.operators.invoices.matching import IS_UNRESOLVED
from tallygate.operators.tickets.planning import triage

REVIEW_DECISIONS = ("accept", "dispute", "write_off")
UNRELATED = "unrelated"

# Added to every example so that its token array is never empty.
_ANY_EXAMPLE = "'<any>'"
_NUM_HASH_FEATURES = 1 << 14


def build_review_examples(
    classified_lines: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Label unresolved lines with their latest review decision. Invoices before `cutoff` form the training set."""
    feature_tokens = f"""array_compact(array({_ANY_EXAMPLE}, 'status=' || status, 'provider=' || provider,
        'size=' || int(signum(supplier_amount) * floor(2 * log2(1 + abs(supplier_amount))))))"""
    with_reviews = classified_lines.filter(IS_UNRESOLVED).join(
        last_reviews(events), ["run_id", "row_id"], "left"
    )
    return with_reviews.selectExpr(
        "row_id",
        "run_id",
        f"CASE WHEN {is_in('decision', REVIEW_DECISIONS)} THEN decision END AS actual",
        f"concat({feature_tokens}, {_words('description')}) AS tokens",
        f"""{holds(f"invoice_date < DATE '{cutoff.isoformat()}'")} AS is_history""",
    )


def build_ticket_examples(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Label ticket descriptions with their triage result. Tickets opened before `cutoff` form the training set."""
    return triage(tickets).selectExpr(
        "ticket_id",
        f"if(NOT in_scope, '{UNRELATED}', operation) AS actual",
        f"array_prepend({_words('description')}, {_ANY_EXAMPLE}) AS tokens",
        f"opened_at < {literal(cutoff)} AS is_history",
    )


def train(examples: DataFrame, default_label: str) -> PipelineModel:
    """Fit on the labelled training set. Fall back to a constant predictor if there are fewer than two classes."""
    training_examples = examples.filter("is_history AND actual IS NOT NULL")
    min_label, max_label = training_examples.selectExpr(
        "min(actual)", "max(actual)"
    ).first()
    if min_label == max_label:
        constant_prediction = f"{literal(min_label or default_label)} AS predicted, {1 if min_label else 0}D AS confidence"
        return Pipeline(
            stages=[
                SQLTransformer(
                    statement=f"SELECT *, {constant_prediction} FROM __THIS__"
                )
            ]
        ).fit(training_examples)
    stages = [
        StringIndexer(
            inputCol="actual", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
    ]
    return Pipeline(stages=stages).fit(training_examples)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `predicted` and `confidence` to the holdout examples, withholding their labels from the model."""
    holdout = examples.filter("NOT is_history").drop("is_history")
    scored = model.transform(
        holdout.withColumnRenamed("actual", "withheld")
    ).withColumnRenamed("withheld", "actual")
    if "probability" in scored.columns:
        # Round first so that tie-breaking does not depend on floating-point summation order.
        scored = scored.withColumn("odds", vector_to_array("probability")).selectExpr(
            "*", "transform(odds, p -> round(p, 6)) AS rounded"
        )
        predicted_label = f"element_at({literal(model.stages[0].labels)}, int(array_position(rounded, array_max(rounded))))"
        scored = scored.selectExpr(
            "*", f"{predicted_label} AS predicted", "array_max(rounded) AS confidence"
        )
    return scored.select(*holdout.drop("tokens").columns, "predicted", "confidence")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled prediction count, accuracy and majority-class baseline."""
    per_label = (
        predictions.filter("actual IS NOT NULL")
        .groupBy("actual")
        .agg(*to_named_columns(size="count(*)", correct="count_if(predicted = actual)"))
    )
    return per_label.selectExpr(
        "coalesce(sum(size), 0) AS labelled",
        "sum(correct) / sum(size) AS accuracy",
        "max(size) / sum(size) AS commonest_label_share",
    )


def _words(text: str) -> str:
    return f"array_distinct(regexp_extract_all(lower(coalesce({text}, '')), {literal(r'[\p{L}\p{N}]+')}, 0))"
