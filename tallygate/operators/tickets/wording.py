"""Train a phrase intent classifier on triaged tickets; it abstains on phrases unlike the training data.

Triage labels apply to whole tickets. For each label, training therefore first selects the ticket's phrase whose words
best predict that label on other tickets, and treats the rest as background. A Naive Bayes model over unigrams and
bigrams is then fitted to those phrases. Every step is an aggregation or a join, so no vocabulary is collected and the
results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.sql import to_named_columns
from tallygate.operators.distributed.joins import skew_join
from tallygate.session import materialize

BACKGROUND_LABEL = "nothing"

# Smoothing: the assumed frequency of a feature that was never seen with a label.
_UNSEEN_RATE = 1e-4
_UNIGRAMS = "split(phrase, ' ')"
_BIGRAMS = f"zip_with(array_prepend({_UNIGRAMS}, '^'), array_append({_UNIGRAMS}, '$'), (a, b) -> a || ' ' || b)"
_FEATURE = f"explode(array_union({_UNIGRAMS}, {_BIGRAMS})) AS feature"


def train_phrase_classifier(examples: DataFrame) -> DataFrame:
    """Fit per-label `weights` for each `feature` on distinct `(bag, labels, phrase)` rows; a bag is a ticket's text."""
    examples = _with_phrase_ids(examples)
    features = examples.selectExpr("*", _FEATURE)
    bag_features = features.select("bag", "labels", "feature").distinct()
    bag_counts = _count_feature_labels(
        bag_features.selectExpr("feature", "posexplode(labels) AS (place, label)")
    )
    predictive_features = bag_counts.selectExpr(
        "feature", "label", "(times - 1) / all_times AS purity"
    ).filter("purity >= 0.5")
    feature_labels = features.selectExpr(
        "number", "feature", "explode(labels) AS label"
    )
    matched_features = skew_join(
        feature_labels, predictive_features, ["feature", "label"]
    )
    purities = matched_features.groupBy("number", "label").agg(
        *to_named_columns(purity="max(purity)")
    )
    candidates = purities.join(examples.hint("merge"), "number")
    best_phrases = candidates.groupBy("bag", "label").agg(
        *to_named_columns(phrase="max(struct(purity, phrase)).phrase")
    )
    best_by_bag = best_phrases.groupBy("bag").agg(
        *to_named_columns(chosen="collect_list(struct(phrase, label))")
    )

    # If no phrase was found for a label, any remaining phrase could express it, so none is used as background.
    phrase_labels = "filter(chosen, one -> one.phrase = phrase).label"
    labels = f"if(size({phrase_labels}) = 0 AND size(chosen) = size(labels), array('{BACKGROUND_LABEL}'), {phrase_labels})"
    labelled = skew_join(examples, best_by_bag, "bag").selectExpr(
        "phrase", f"posexplode({labels}) AS (place, label)"
    )
    labelled = materialize(labelled)
    label_counts = labelled.groupBy("label").agg(*to_named_columns(phrases="count(*)"))
    weight = f"struct(label, ln(1 + times / phrases / {_UNSEEN_RATE}D) AS weight, times / all_times AS purity)"
    feature_counts = skew_join(
        _count_feature_labels(labelled.selectExpr("*", _FEATURE)), label_counts, "label"
    )
    return materialize(
        feature_counts.groupBy("feature").agg(
            *to_named_columns(weights=f"collect_list({weight})")
        )
    )


def classify_phrases(phrases: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely `label` of each distinct `phrase`, omitting phrases with no feature typical of it.

    `familiarity` is the fraction of the phrase's features seen with that label in training. `new_words` counts
    out-of-vocabulary words, excluding the first word, which is often a name. `is_variant` is true when those words
    account for all unseen features.
    """
    phrases = _with_phrase_ids(phrases.select("phrase").distinct())
    is_interior = "NOT (startswith(feature, '^ ') OR endswith(feature, ' $')) OR contains(phrase, feature)"
    features = phrases.selectExpr("*", _FEATURE).selectExpr(
        "number",
        "feature",
        "NOT contains(feature, ' ') AND feature <> substring_index(phrase, ' ', 1) AS is_later_word",
        f"contains(feature, ' ') AND ({is_interior}) OR feature = phrase AS is_inner_pair",
    )
    features = skew_join(features, model, "feature", "left")
    # Sum as integers so the score does not depend on summation order.
    aggregates = {
        "score": "sum(bigint(weight * 1e6))",
        "known": "count(label)",
        "purity": "max(purity)",
    }
    aggregates["pair_purity"] = "max(purity) FILTER (WHERE is_inner_pair)"
    by_label = features.selectExpr("*", "inline_outer(weights)").groupBy(
        "number", "label"
    )
    scores = by_label.agg(
        *to_named_columns(
            **aggregates, new_words="count_if(label IS NULL AND is_later_word)"
        )
    )
    argmax_expr = "max(struct(score, label, known, purity, pair_purity))"
    predictions = scores.groupBy("number").agg(
        *to_named_columns(best=argmax_expr, new_words="sum(new_words)")
    )
    predictions = predictions.join(phrases.hint("merge"), "number")
    feature_count = f"size(array_union({_UNIGRAMS}, {_BIGRAMS}))"
    is_typical = "if(new_words = 0, best.pair_purity, best.purity) >= 0.5"
    return predictions.filter(
        f"best.label <> '{BACKGROUND_LABEL}' AND {is_typical}"
    ).selectExpr(
        "phrase",
        "best.label",
        f"best.known / {feature_count} AS familiarity",
        "new_words",
        f"best.known + 3 * new_words >= {feature_count} AS is_variant",
    )


def _with_phrase_ids(phrases: DataFrame) -> DataFrame:
    """Add a stable id, `number`. Feature rows carry the id because repeating the phrase is quadratic in its length."""
    return materialize(
        phrases.selectExpr("*", "monotonically_increasing_id() AS number")
    )


def _count_feature_labels(occurrences: DataFrame) -> DataFrame:
    """Count each feature per label (`times`) and overall (`all_times`); `place` indexes an example's labels."""
    counts = occurrences.groupBy("feature", "label").agg(
        *to_named_columns(times="count(*)", holders="count_if(place = 0)")
    )
    return counts.selectExpr(
        "feature",
        "label",
        "times",
        "sum(holders) OVER (PARTITION BY feature) AS all_times",
    )
