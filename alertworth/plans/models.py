"""Machine learning jobs. Payment models are trained only on payments whose labels have matured."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.functions.numbers import or_zero
from alertworth.functions.text import split_names
from alertworth.learning import calibration, classifiers, peer_groups, rule_search
from alertworth.operators import (
    conversion,
    facts,
    incremental,
    labels,
    queue,
    rule_logic,
)
from alertworth.operators.ordered import add_row_numbers
from alertworth.plans import layout
from alertworth.plans.shared import load_first_decisions, load_wide_payments
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import Location, Tables

log = logging.getLogger(__name__)

# These fields are set after a payment's outcome is known, so using them in a rule would cause target leakage.
_LEAKAGE_FIELDS = ("p_status", "o_risk_labels", "o_reviewed_at")


def fraud_model(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    token_slots: int = classifiers.DEFAULT_TOKEN_SLOTS,
) -> DataFrame:
    """Train and save a fraud classifier on mature payments, then score the more recent payments.

    The model uses only features available at payment creation. Its ROC AUC on the recent payments is logged
    and written alongside that of the existing score. Banks, email domains and memo words are hashed into
    `token_slots` buckets; increase it to limit collisions if the number of distinct tokens approaches it.
    """
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    wide_df = load_wide_payments(tables)
    outcomes_df = labels.get_labeled_outcomes(tables["payment_labels"])
    is_mature = F.col("p_created_at") < settings.mature_before

    trained_model = classifiers.train_payment_model(
        wide_df.where(is_mature).join(outcomes_df, "payment_id"), token_slots
    )
    model = classifiers.save_and_load(trained_model, folder.path_of(layout.FRAUD_MODEL))
    scored_df = classifiers.score(model, wide_df.where(~is_mature)).join(
        outcomes_df, "payment_id", "left"
    )
    scored_df = checkpoint(
        scored_df.select("payment_id", "is_fraud", "fraud_probability", "m_score")
    )

    auc_scores = classifiers.compute_roc_auc(
        scored_df,
        {"model": F.col("fraud_probability"), "stored_score": or_zero("m_score")},
    )
    log.info(
        "Area under the ROC curve: %(model)s for the model, %(stored_score)s for the stored score",
        auc_scores,
    )
    folder.write_text(
        layout.FRAUD_MODEL_QUALITY, json.dumps({"area_under_roc": auc_scores})
    )
    return scored_df.drop("m_score")


def review_priority_model(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank unreviewed queue rows by fraud probability so that analysts review the riskiest first.

    The model is trained on all past reviews, with alert names and amount as its only features. `is_fraud` is
    returned for evaluation and is not a feature.
    """
    tables = Tables(spark, data_dir)
    cleaned_df = queue.clean_sheet(tables["review_sheet"]).where(queue.has_id())
    tagged_df = labels.add_fraud_tags(
        cleaned_df.withColumn("names", split_names("alert_codes")),
        tables["payment_labels"],
    )
    trained_model = classifiers.train_review_model(queue.filter_reviewed(tagged_df))
    model = classifiers.save_and_load(
        trained_model, RunFolder(spark, output_dir).path_of(layout.REVIEW_MODEL)
    )
    scored_df = classifiers.score(
        model, tagged_df.where(queue.in_scope(settings) & ~queue.is_reviewed())
    )
    output_df = scored_df.select(
        "source_file", "row_no", "payment_id", "is_fraud", "fraud_probability"
    )
    return add_row_numbers(
        output_df, [-F.col("fraud_probability"), "source_file", "row_no"], "position"
    )


def score_calibration(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate stored model scores to fraud rates using mature, labelled payments.

    Isotonic regression keeps the rate non-decreasing in the score, so a rule's score threshold can be
    chosen from a target bad rate.
    """
    tables = Tables(spark, data_dir)
    mature_df = facts.with_model_values(
        tables["payments"].where(F.col("created_at") < settings.mature_before)
    )
    scores_df = mature_df.select("payment_id", F.col("m_score").alias("score"))
    return calibration.calibrate(
        scores_df.join(
            labels.get_labeled_outcomes(tables["payment_labels"]), "payment_id"
        )
    )


def learned_rule_candidates(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Learn and write up to ten short rules that detect fraud missed by the decision system.

    Rules are trained on mature payments. Review load and fraud are also reported on the more recent
    payments, as a holdout set, to show which rules generalise.
    """
    tables = Tables(spark, data_dir)
    wide_df = load_wide_payments(tables).where(F.isnotnull("p_created_at"))
    examples_df = incremental.attach_outcomes(
        wide_df,
        load_first_decisions(tables),
        labels.aggregate_labels(tables["payment_labels"]),
    )
    examples_df = examples_df.withColumns(
        {
            "is_fraud": F.col("fraud_rows") > 0,
            "training": F.col("p_created_at") < settings.mature_before,
        }
    )
    available_facts = rule_logic.load_facts(tables["feature_catalog"], wide_df.schema)
    eligible_facts = {
        name: fact
        for name, fact in available_facts.items()
        if fact.field not in _LEAKAGE_FIELDS
    }
    rules_df = checkpoint(
        rule_search.learn_rules(examples_df, eligible_facts, settings)
    )

    name = F.format_string("Learned rule %d", "rule_no")
    document = F.from_json(
        conversion.render_rule_json(name, F.col("conditions_json"), name),
        layout.LEARNED_RULES.schema,
    )
    RunFolder(spark, output_dir).write(
        layout.LEARNED_RULES, rules_df.select(document.alias("rule")).select("rule.*")
    )
    return rules_df


def payer_peer_groups(
    spark: SparkSession, data_dir: Location, groups: int = 6
) -> DataFrame:
    """Cluster payers by payment count, volume, payees and wires, and compute each payer's distance to its cluster.

    Clustering is unsupervised, so outliers may reveal patterns that no existing alert covers.
    """
    return peer_groups.assign_peer_groups(
        peer_groups.build_payer_profiles(Tables(spark, data_dir)["payments"]), groups
    )
