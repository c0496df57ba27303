"""Logistic regression on categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.operators.joins import join_lookup

_NUM_HASHED_FEATURES = 1 << 16
_MAX_ITERATIONS = 40


def with_predicted_probability(
    df: DataFrame,
    feature_groups: Sequence[Sequence[str]],
    label: str,
    is_training: Column,
    output_col: str,
) -> DataFrame:
    """Add the predicted probability of a boolean ``label``, fitted on the ``is_training`` rows.

    Each feature group is a single column or a feature cross, with one weight per combination of
    values; null is its own category. Regularization shrinks the weights of rare categories towards
    zero, and unseen ones have no effect. Rows are pre-aggregated by all feature columns, so training
    and scoring use far fewer vectors. Without training rows the probability is 0.5. ``df`` is read
    twice.
    """
    columns = list(
        dict.fromkeys(column for group in feature_groups for column in group)
    )
    # Structs with null fields compare equal, which makes the join key null-safe.
    keyed = df.withColumn("_values", F.struct(*columns))
    counts = keyed.groupBy("_values").agg(
        F.array(
            *(F.count_if(is_training & (F.col(label) == y)) for y in (False, True))
        ).alias("n")
    )
    terms = [
        F.to_json(F.struct(F.lit(i), *group)) for i, group in enumerate(feature_groups)
    ]
    counts = counts.select("*", "_values.*").select(
        "_values", "n", F.array(*terms).alias("terms")
    )
    counts = scratch.materialize(counts, "combinations")

    examples = counts.select("terms", F.posexplode("n").alias("label", "weight"))
    examples = examples.where(F.col("weight") > 0)
    total_weight = examples.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return df.withColumn(output_col, F.lit(0.5))
    hashing = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    # Save and reload to detach the model from its session, which cannot always be serialized to tasks.
    model_path = scratch.new_scratch_path(df.sparkSession, "model")
    Pipeline(stages=[hashing, regression]).fit(examples).save(model_path)
    scored = PipelineModel.load(model_path).transform(counts)
    probabilities = scored.select(
        "_values", vector_to_array(F.col("probability"))[1].alias(output_col)
    )
    return join_lookup(keyed, probabilities, ["_values"], "inner").drop("_values")
