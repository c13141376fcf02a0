"""Movie recommendations from a factorised table of users and movies.

A predicted rating is the mean rating, plus how far the user and the movie lie from
it, plus the product of a few factors that alternating least squares finds for each
user and each movie in what is left.  Offsets of users and movies with few ratings
are drawn towards zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows

RANK = 8
ROUNDS = 5
PENALTY = 1.0
# So many ratings at the mean are added to those of each user and movie.
PRIOR = 25

# Users and movies whose predictions one step computes together.
BLOCK_USERS = 1024
BLOCK_MOVIES = 8192


class Tastes(NamedTuple):
    """What is known of users (user, user_id, bias, factors) and movies (item, movie,
    bias, factors); ``user`` and ``item`` count them from 0."""

    mean: float
    users: DataFrame
    movies: DataFrame


def hold_out_latest(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(held out, rest): the latest rating of each user with two or more, the first
    title on a tie, and all others."""
    last = F.min(F.struct((-F.unix_micros("rated_at")).alias("age"), "movie"))
    chosen = (current.groupBy("user_id").agg(last.alias("last"), F.count("*").alias("n")).where("n > 1")
              .select("user_id", "last.movie"))
    key = ["user_id", "movie"]
    return current.join(chosen, key, "left_semi"), current.join(chosen, key, "left_anti")


def _bias(rows: DataFrame, key: str, rest: Column) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(rest) / (F.count("*") + PRIOR)).alias("bias"))


def learn(ratings: DataFrame, everyone: DataFrame, path: str) -> Tastes:
    """Tastes learnt from ``ratings`` (user_id, movie, rating) for all users and movies
    of ``everyone`` (user_id, movie).  Those without ratings get no bias and no factors.
    ``path`` is a new folder for the result."""
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    number_rows(everyone.select("user_id").distinct(), [], ["user_id"], "user").write.parquet(f"{path}/user-numbers")
    number_rows(everyone.select("movie").distinct(), [], ["movie"], "item").write.parquet(f"{path}/movie-numbers")
    users, movies = (spark.read.parquet(f"{path}/{name}-numbers") for name in ("user", "movie"))
    of_movie = _bias(ratings, "movie", F.col("rating") - mean).withColumnRenamed("bias", "of_movie")
    rows = ratings.join(of_movie, "movie").withColumn("rest", F.col("rating") - mean - F.col("of_movie"))
    of_user = _bias(rows, "user_id", F.col("rest")).withColumnRenamed("bias", "of_user")
    (rows.join(of_user, "user_id").join(users, "user_id").join(movies, "movie")
     .select(F.col("user").cast("int"), F.col("item").cast("int"),
             (F.col("rest") - F.col("of_user")).cast("float").alias("rest")).write.parquet(f"{path}/rest"))
    rest = spark.read.parquet(f"{path}/rest")
    none = F.array_repeat(F.lit(0.0).cast("float"), RANK)
    by_user = by_item = spark.createDataFrame([], "id int, features array<float>")
    if not rest.isEmpty():
        model = ALS(rank=RANK, maxIter=ROUNDS, regParam=PENALTY, seed=1, userCol="user", itemCol="item",
                    ratingCol="rest").fit(rest)
        by_user, by_item = model.userFactors, model.itemFactors
    (users.join(of_user, "user_id", "left").join(by_user.withColumnRenamed("id", "user"), "user", "left")
     .select("user", "user_id", F.coalesce("of_user", F.lit(0.0)).alias("bias"), F.coalesce("features", none).alias("factors"))
     .write.parquet(f"{path}/users"))
    (movies.join(of_movie, "movie", "left").join(by_item.withColumnRenamed("id", "item"), "item", "left")
     .select("item", "movie", F.coalesce("of_movie", F.lit(0.0)).alias("bias"), F.coalesce("features", none).alias("factors"))
     .write.parquet(f"{path}/movies"))
    return Tastes(mean, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies"))


def predict(tastes: Tastes, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, movie and further columns) with ``predicted``, from 1 to 5."""
    users = tastes.users.select("user_id", F.col("bias").alias("_u"), F.col("factors").alias("_uf"))
    movies = tastes.movies.select("movie", F.col("bias").alias("_m"), F.col("factors").alias("_mf"))
    taste = F.aggregate(F.zip_with("_uf", "_mf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    return (pairs.join(users, "user_id").join(movies, "movie")
            .withColumn("predicted", F.greatest(F.lit(1.0), F.least(
                F.lit(5.0), F.lit(tastes.mean) + F.col("_u") + F.col("_m") + taste)))
            .select(*pairs.columns, "predicted"))


def recommend(tastes: Tastes, rated: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, place, movie, predicted): the ``k`` movies with the highest predictions
    that each user has not rated, or all of them if fewer.

    Blocks of users meet blocks of movies, and of each block of movies only a user's
    ``k`` best go on."""
    seen = (rated.select("user_id", "movie").join(tastes.movies.select("movie", "item"), "movie")
            .groupBy("user_id").agg(F.collect_set("item").alias("seen")))
    users = (tastes.users.join(seen, "user_id", "left").groupBy(F.expr(f"user div {BLOCK_USERS}").alias("users"))
             .agg(F.collect_list(F.struct("user_id", "bias", "factors", "seen")).alias("user")))
    movies = (tastes.movies.groupBy(F.expr(f"item div {BLOCK_MOVIES}").alias("movies"))
              .agg(F.array_sort(F.collect_list(F.struct("item", "bias", "factors"))).alias("item")))
    mean = tastes.mean

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                people, items = batch["user"][at].as_py(), batch["item"][at].as_py()
                number = np.array([x["item"] for x in items])
                score = (np.array([x["factors"] for x in people]) @ np.array([x["factors"] for x in items]).T
                         + np.array([x["bias"] for x in people])[:, None] + np.array([x["bias"] for x in items]) + mean)
                for row, person in zip(score, people):
                    row[np.isin(number, person["seen"] or [])] = -np.inf
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                own = np.take_along_axis(score, top, axis=1)
                open_ = np.isfinite(own)
                ids = np.array([x["user_id"] for x in people])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, open_.sum(axis=1))), pa.array(number[top][open_]), pa.array(own[open_])],
                    ["user_id", "item", "score"])

    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    return (users.crossJoin(movies).repartition("users", "movies").mapInArrow(best, "user_id long, item long, score double")
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
            .join(tastes.movies.select("item", "movie"), "item")
            .select("user_id", "place", "movie", F.greatest(F.lit(1.0), F.least(F.lit(5.0), "score")).alias("predicted")))
