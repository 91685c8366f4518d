"""Fraud classifiers: logistic regression on a few numeric features and a bag of categorical tokens.

The objective is convex and training uses every row, so the fit does not depend on input partitioning.
Rows with missing values or unseen banks, domains or alert names are scored like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.operators.joins import union_by_name
from alertworth.operators.ordered import RangePartitionedRows
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import create_local_dataframe

# Columns available when a payment is created. IDs, final status and analyst labels are excluded.
PAYMENT_INPUTS = (
    "p_amount",
    "p_created_at",
    "p_scheduled_at",
    "p_create_origin",
    "p_delivery_type",
    "p_is_financed",
    "p_memo",
    "p_tags",
    "o_created_at",
    "o_create_origin",
    "o_tax_id_type",
    "dm_created_at",
    "dm_is_verified",
    "dm_routing_number",
    "dm_contact_email",
    "m_score",
    "m_ip_network_score",
    "m_ip_identity_score",
    "m_ip_is_proxy",
)

# Feature engineering is written in SQL so that it is saved with the model.
_PAYMENT_NUMERIC_FEATURES = {
    "score_logit": "ln(greatest(m_score, 0.01) / greatest(1 - coalesce(m_score, 0), 0.01))",
    "network": "4 * least(greatest(m_ip_network_score, 0), 1)",
    "identity": "least(greatest(m_ip_identity_score, 0), 1000) / 100",
    "size": "ln(1 + greatest(double(p_amount), 0))",
}
_PAYMENT_TOKENS_SQL = r"""
    array_except(concat(
        array(
            'type:' || p_delivery_type, 'origin:' || p_create_origin, 'financed:' || p_is_financed,
            'payer origin:' || o_create_origin, 'tax id:' || o_tax_id_type, 'verified:' || dm_is_verified,
            'bank:' || trim(LEADING '0' FROM dm_routing_number), 'proxy:' || m_ip_is_proxy,
            'domain:' || lower(trim(substring_index(dm_contact_email, '@', -1))),
            'hour:' || hour(p_created_at) div 3, 'whole thousands:' || (p_amount % 1000 = 0),
            'under a round limit:' || (p_amount % 5000 >= 4700),
            'no score:' || isnull(m_score), 'no identity:' || isnull(m_ip_identity_score)),
        transform(array(2, 5, 10, 20),
            days -> if(datediff(p_created_at, dm_created_at) < days, 'payee<' || days, NULL)),
        transform(array(15, 30, 60, 120),
            days -> if(datediff(p_created_at, o_created_at) < days, 'payer<' || days, NULL)),
        transform(array(1, 2, 4),
            days -> if(datediff(p_scheduled_at, p_created_at) < days, 'leaves<' || days, NULL)),
        transform(coalesce(p_tags, array()), tag -> 'tag:' || tag),
        transform(regexp_extract_all(lower(coalesce(p_memo, '')), '\\p{L}+', 0), word -> 'memo:' || word)
    ), array(NULL))"""

_REVIEW_NUMERIC_FEATURES = {"size": "ln(1 + greatest(double(amount), 0))"}
_REVIEW_TOKENS_SQL = """
    array_append(transform(coalesce(names, array()), name -> 'alert:' || name), 'no amount:' || isnull(amount))"""

DEFAULT_TOKEN_SLOTS = 1 << 18
# Spark's maximum vector size, so that no alert name is dropped from the vocabulary.
_MAX_VOCAB_SIZE = 2**31 - 1
# The inverse variance of the Gaussian prior on each coefficient. Its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 2.0


def train_payment_model(
    examples: DataFrame, num_hash_buckets: int = DEFAULT_TOKEN_SLOTS
) -> PipelineModel:
    """Train an `is_fraud` classifier on the wide payment table's `PAYMENT_INPUTS`, with feature hashing for tokens."""
    hashing_tf = HashingTF(numFeatures=num_hash_buckets)
    return _train(
        examples.select(*PAYMENT_INPUTS, "is_fraud"),
        _PAYMENT_NUMERIC_FEATURES,
        _PAYMENT_TOKENS_SQL,
        hashing_tf,
    )


def train_review_model(examples: DataFrame) -> PipelineModel:
    """Train an `is_fraud` classifier on each sheet row's alert `names` and `amount`, with one coefficient per name."""
    vectorizer = CountVectorizer(vocabSize=_MAX_VOCAB_SIZE)
    return _train(
        examples.select("names", "amount", "is_fraud"),
        _REVIEW_NUMERIC_FEATURES,
        _REVIEW_TOKENS_SQL,
        vectorizer,
    )


def save_and_load(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model with its feature stages and reload it, so that scoring uses the persisted model.

    A freshly trained model also references its session, which cannot always be serialized to executors.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a non-null `fraud_probability` column."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("fraud_probability")
    )


def compute_roc_auc(
    df: DataFrame, scores: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each score against `is_fraud`; None unless both classes are present."""
    score_structs = [
        F.struct(F.lit(name).alias("name"), value.alias("value"))
        for name, value in scores.items()
    ]
    class_counts = (
        df.select("is_fraud", F.inline(F.array(*score_structs)))
        .groupBy("name", "value")
        .agg(
            F.count_if("is_fraud").alias("fraud"),
            F.count_if(~F.col("is_fraud")).cast("double").alias("sound"),
        )
    )
    ranked = (
        RangePartitionedRows.of(class_counts, ["name"], ["value"])
        .look_back({"sound_below": "sound"})
        .rows
    )
    u_statistic = F.sum(F.col("fraud") * (F.col("sound_below") + F.col("sound") / 2))
    aucs = ranked.groupBy("name").agg(
        F.try_divide(u_statistic, F.sum("fraud") * F.sum("sound"))
    )
    return {**dict.fromkeys(scores), **dict(aucs.collect())}


def _train(
    examples: DataFrame,
    numeric_features: Mapping[str, str],
    tokens_sql: str,
    encoder: HashingTF | CountVectorizer,
) -> PipelineModel:
    """Fit the pipeline. Add-one smoothing of the base rate keeps the fit well defined when a class is absent."""
    smoothing_rows = create_local_dataframe(
        examples.sparkSession, [(True,), (False,)], "is_fraud boolean"
    )
    labelled = checkpoint(
        union_by_name(examples, smoothing_rows).withColumn(
            "label", F.col("is_fraud").cast("double")
        )
    )
    features_sql = ", ".join(
        f"{expr} AS {name}"
        for name, expr in {**numeric_features, "tokens": tokens_sql}.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        encoder.setParams(inputCol="tokens", outputCol="bag", binary=True),
        VectorAssembler(inputCols=[*numeric_features, "bag"], outputCol="features"),
        LogisticRegression(
            regParam=_PRIOR_STRENGTH / labelled.count(),
            standardization=False,
            maxIter=25,
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)
