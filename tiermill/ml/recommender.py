"""Collaborative filtering with alternating least squares (ALS).

Ratings tables have ``user``, ``item`` and ``rating`` columns, with one row per user-item pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.operators.joins import join_lookup
from tiermill.operators.ordered import running_sum, scan_groups
from tiermill.operators.ranking import top_n_per_group
from tiermill.session import run_concurrently

_ENTITY_COLUMNS = ("user", "item")
# Every user block exchanges factors with every item block, so the number of blocks grows with the
# square root of the rating count.
_RATINGS_PER_BLOCK_PAIR = 50_000
_MIN_BLOCKS = 4
# Skewed users and items are salted into parts. The part size limit is this fraction of a block,
# but never below the minimum rating count.
_PART_BLOCK_FRACTION = 0.25
_MIN_PART_RATINGS = 1000
# Pseudo-count of neutral ratings that shrinks each bias, so a single rating cannot dominate it.
_BIAS_DAMPING = 2
# Number of users scored against a tile's items at once, which bounds memory use.
_USERS_PER_MATMUL = 512


@dataclass(frozen=True)
class FactorModel:
    """A fitted model, stored as ``user, user_factors`` and ``item, item_factors`` tables."""

    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to user-item pairs, dropping cold-start users and items."""
        joined = join_lookup(pairs, self.items, ["item"], "inner")
        joined = join_lookup(joined, self.users, ["user"], "inner", key_source=pairs)
        products = F.zip_with(
            "user_factors", "item_factors", lambda u, i: u.cast("double") * i
        )
        score = F.aggregate(
            products, F.lit(0.0), lambda total, product: total + product
        )
        return joined.select(*pairs.columns, score.alias("prediction"))

    def recommend(
        self,
        seen: DataFrame,
        k: int,
        users_per_tile: int = 50_000,
        items_per_tile: int = 20_000,
    ) -> DataFrame:
        """Return each user's top ``k`` items not in ``seen``, as ``user, place, item, score``.

        The result is exact regardless of how many items a user has seen. The score matrix is
        partitioned into tiles of bounded size; each task multiplies one tile's factors and emits
        only its top ``k`` items per user. Nothing is broadcast, and each list of seen items is
        bounded by the tile width.
        """
        parallelism = self.users.sparkSession.sparkContext.defaultParallelism
        num_buckets = {
            "user": max(math.ceil(self.users.count() / users_per_tile), parallelism),
            "item": max(math.ceil(self.items.count() / items_per_tile), 1),
        }

        def assign_bucket(entity: str) -> Column:
            return F.pmod(F.hash(entity), F.lit(num_buckets[entity])).alias(
                f"{entity}_band"
            )

        def explode_buckets(entity: str) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.lit(num_buckets[entity] - 1))
            ).alias(f"{entity}_band")

        def group_by_tile(df: DataFrame) -> GroupedData:
            tile = F.col("user_band") * num_buckets["item"] + F.col("item_band")
            tiled = df.withColumn("tile", tile).repartitionById(
                math.prod(num_buckets.values()), "tile"
            )
            return tiled.groupBy("tile")

        seen_items = seen.groupBy("user", assign_bucket("item")).agg(
            F.collect_list("item").alias("seen")
        )
        users = self.users.select("*", assign_bucket("user"), explode_buckets("item"))
        items = self.items.select("*", assign_bucket("item"), explode_buckets("user"))
        candidates = (
            group_by_tile(users.join(seen_items, ["user", "item_band"], "left"))
            .cogroup(group_by_tile(items))
            .applyInArrow(
                _make_tile_scorer(k), "user bigint, item bigint, score double"
            )
        )
        return top_n_per_group(candidates, ["user"], [F.desc("score"), "item"], k)


def fit_factor_model(
    ratings: DataFrame,
    rank: int = 8,
    iterations: int = 5,
    regularization: float = 0.1,
    seed: int = 42,
) -> FactorModel:
    """Fit user and item factors and write them to scratch. ``ratings`` is read several times.

    A prediction is the sum of the global mean, the item and user biases, and the ALS estimate of
    the residual. ALS alone does worse than the mean for users with few ratings. The biases are
    appended as two extra factors, so a prediction is still one dot product.

    ALS keeps all ratings of an item in one block. To avoid skew, a heavily rated item is salted into
    several virtual items, each with a random subset of its raters, and their factors are averaged.
    Users are handled the same way.
    """
    spark = ratings.sparkSession
    overflow_checks = [
        F.bool_or(F.col(entity).try_cast("int").isNull()).alias(entity)
        for entity in _ENTITY_COLUMNS
    ]
    stats = ratings.agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean"), *overflow_checks
    ).first()
    if not stats.n:
        empty_factors = F.array().cast("array<float>")
        return FactorModel(
            *(
                ratings.select(entity, empty_factors.alias(f"{entity}_factors"))
                for entity in _ENTITY_COLUMNS
            )
        )

    num_blocks = max(math.isqrt(stats.n // _RATINGS_PER_BLOCK_PAIR), _MIN_BLOCKS)
    ratings_per_part = max(
        _PART_BLOCK_FRACTION * stats.n / num_blocks, _MIN_PART_RATINGS
    )
    residuals = ratings.select(
        *_ENTITY_COLUMNS, (F.col("rating") - stats.mean).alias("rating")
    )
    biases = {}
    for entity in ("item", "user"):
        biases[entity] = _compute_biases(
            residuals, entity, ratings_per_part, too_wide=stats[entity]
        )
        salted_id = F.col("first_id") + F.pmod(
            F.xxhash64(*_ENTITY_COLUMNS), F.col("parts")
        )
        residuals = (
            join_lookup(
                residuals, biases[entity], [entity], "inner", key_source=ratings
            )
            .withColumns(
                {"rating": F.col("rating") - F.col("offset"), f"{entity}_id": salted_id}
            )
            .drop("offset", "first_id", "parts")
        )

    model = ALS(
        userCol="user_id",
        itemCol="item_id",
        rank=rank,
        maxIter=iterations,
        regParam=regularization,
        seed=seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=4,
    ).fit(residuals)

    def materialize_factors(entity: str) -> DataFrame:
        als_factors, bias_factors = {
            "user": (
                model.userFactors,
                F.array(F.col("offset") + stats.mean, F.lit(1.0)),
            ),
            "item": (model.itemFactors, F.array(F.lit(1.0), "offset")),
        }[entity]
        ids = F.explode(
            F.sequence("first_id", F.col("first_id") + F.col("parts") - 1)
        ).alias("id")
        mean = F.array(*(F.avg(F.col("features")[i]) for i in range(rank))).alias(
            "mean"
        )
        salted_factors = als_factors.join(biases[entity].select("*", ids), "id")
        merged = salted_factors.groupBy(entity, "offset").agg(mean)
        factors = (
            F.concat("mean", bias_factors)
            .cast("array<float>")
            .alias(f"{entity}_factors")
        )
        return scratch.materialize(merged.select(entity, factors), entity)

    try:
        return FactorModel(
            *run_concurrently(spark, materialize_factors, _ENTITY_COLUMNS)
        )
    finally:
        _unpersist_factors(model)


def _compute_biases(
    residuals: DataFrame, entity: str, ratings_per_part: float, too_wide: bool
) -> DataFrame:
    """Compute each user's or item's damped bias (``offset``) and assign its salted MLlib ids.

    Each gets ``parts`` consecutive ids starting at ``first_id``, which spreads them across blocks.
    The ids fit in 32 bits; ``too_wide`` indicates that the original ids do not.
    """
    biases = residuals.groupBy(entity).agg(
        (F.sum("rating") / (F.count("*") + _BIAS_DAMPING)).alias("offset"),
        F.ceil(F.count("*") / ratings_per_part).alias("parts"),
    )
    biases = scratch.materialize(biases, "offsets")
    if not too_wide and biases.where(F.col("parts") > 1).isEmpty():
        return biases.withColumn("first_id", F.col(entity))
    indexed = scan_groups(biases, [], [entity], first_id=running_sum("parts"))
    indexed = indexed.withColumn("first_id", F.col("first_id") - F.col("parts"))
    return scratch.materialize(indexed, "ids")


def _unpersist_factors(model: ALSModel) -> None:
    """Unpersist the factor RDDs left cached in a model's lineage; MLlib has no API for this."""
    pending = [model.userFactors._jdf.rdd(), model.itemFactors._jdf.rdd()]
    visited = set()
    while pending:
        rdd = pending.pop()
        if rdd.id() not in visited:
            visited.add(rdd.id())
            parents = rdd.dependencies()
            pending += [parents.apply(i).rdd() for i in range(parents.size())]
            if (rdd.name() or "").startswith(("userFactors", "itemFactors")):
                rdd.unpersist(False)


def _make_tile_scorer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the tile-scoring UDF. It is self-contained, so workers need not import this package."""

    def to_matrix(factors):
        return factors.combine_chunks().flatten().to_numpy().reshape(len(factors), -1)

    def score_tile(users, items):
        schema = pa.schema(
            {"user": pa.int64(), "item": pa.int64(), "score": pa.float64()}
        )
        if not users.num_rows or not items.num_rows:
            return schema.empty_table()
        items = items.sort_by("item")
        item_ids = items["item"].to_numpy()
        item_matrix = to_matrix(items["item_factors"])
        top_k = min(k, len(item_ids))

        results = []
        for start in range(0, users.num_rows, _USERS_PER_MATMUL):
            batch = users.slice(start, _USERS_PER_MATMUL)
            scores = to_matrix(batch["user_factors"]) @ item_matrix.T

            seen = batch["seen"].combine_chunks()
            seen_ids = seen.flatten().to_numpy()
            rows = np.repeat(
                np.arange(len(seen)), seen.value_lengths().fill_null(0).to_numpy()
            )
            columns = np.searchsorted(item_ids, seen_ids).clip(max=len(item_ids) - 1)
            in_model = item_ids[columns] == seen_ids
            scores[rows[in_model], columns[in_model]] = -np.inf

            top_indices = np.argpartition(scores, -top_k, axis=1)[:, -top_k:]
            top_scores = np.take_along_axis(scores, top_indices, axis=1).ravel()
            user_ids = np.repeat(batch["user"].to_numpy(), top_k)
            table = pa.table(
                [user_ids, item_ids[top_indices].ravel(), top_scores], schema=schema
            )
            results.append(table.filter(np.isfinite(top_scores)))
        return pa.concat_tables(results)

    return score_tile
