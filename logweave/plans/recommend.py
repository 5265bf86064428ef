"""A collaborative-filtering model of movie ratings.

Alternating least squares factors the user-movie rating matrix into low-rank
user and movie vectors, distributed over the cluster by user and movie
blocks.  The model predicts a user's rating of a movie; recommendations are
each user's best-scored movies among those the user has not rated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.numbering import number_rows
from logweave.operators.similarity import similar_items
from logweave.plans.ratings import RATING_PARSE_SQL, parse_ratings
from logweave.session import checkpoint_root
from logweave.sources.files import load_table

TIER_BASE = 8


@dataclass(frozen=True)
class RatingModel:
    """A fitted model with its error on held-out ratings.

    Factors model the deviation from the mean training rating, so
    predictions are ``mean + user . movie`` and heavy regularisation falls
    back to the mean rather than to zero.
    """

    model: ALSModel
    mean: float
    holdout_rmse: float
    baseline_rmse: float

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows holding ``user`` and ``item`` ids."""
        return self.model.transform(pairs).withColumn(
            "prediction", F.col("prediction") + F.lit(self.mean))


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One entry per (user, movie): the mean of that user's ratings of the movie.

    ``user`` and ``item`` number the ids in their order, so that no two share a number.
    """
    matrix = ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    for name, number in (("user_id", "user"), ("movie_id", "item")):
        ids = number_rows(matrix.select(name).distinct(), [name], number)
        matrix = matrix.join(ids.withColumn(number, F.col(number).cast("int")), name)
    return matrix


def similar_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies that the same users rated most alike, for each movie."""
    found = similar_items(ratings, "user_id", "movie_id", "rating", k)
    return found.select(F.col("item").alias("movie_id"), "rank", F.col("other").alias("similar_id"), "similarity")


def fit(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.3,
        holdout: float = 0.2, seed: int = 42, matrix: DataFrame | None = None) -> RatingModel:
    """Fit on part of the ratings and measure RMSE on the held-out rest.

    The baseline is the RMSE of predicting every held-out rating with the
    training mean, the bar a useful model must clear.
    """
    matrix = matrix if matrix is not None else rating_matrix(ratings)
    train, test = matrix.randomSplit([1.0 - holdout, holdout], seed)
    mean = train.agg(F.avg("rating")).first()[0]
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item",
              ratingCol="residual", coldStartStrategy="drop", seed=seed)
    model = als.fit(train.withColumn("residual", F.col("rating") - F.lit(mean)))
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    fitted = RatingModel(model, mean, 0.0, 0.0)
    rmse = evaluator.evaluate(fitted.predict(test))
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return RatingModel(model, mean, rmse, baseline)


def fit_all(matrix: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.3,
            seed: int = 42) -> RatingModel:
    """Fit on every rating, for serving; accuracy is measured separately with ``fit``."""
    mean = matrix.agg(F.avg("rating")).first()[0]
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item",
              ratingCol="residual", coldStartStrategy="drop", seed=seed)
    model = als.fit(matrix.withColumn("residual", F.col("rating") - F.lit(mean)))
    return RatingModel(model, mean, float("nan"), float("nan"))


def recommend(fitted: RatingModel, ratings: DataFrame, k: int = 10,
              matrix: DataFrame | None = None, tier_base: int = TIER_BASE) -> DataFrame:
    """Each user's ``k`` best-scored movies that the user has not rated.

    A user who rated ``r`` movies needs the top ``k + r`` scored movies for
    ``k`` unseen ones to survive removing the rated ones.  Users are grouped
    by the power of ``tier_base`` at or above their ``r`` and each group asks
    the model for ``k`` plus that bound, so a few heavy raters do not make
    every user carry thousands of candidates; the result is still exact.
    """
    matrix = matrix if matrix is not None else rating_matrix(ratings)
    rated = matrix.groupBy("user").agg(F.count(F.lit(1)).alias("_rated"))
    tiers = rated.withColumn("_tier", F.ceil(F.log(float(tier_base), F.greatest(F.col("_rated"), F.lit(1)))
                                             - F.lit(1e-9)).cast("int"))
    levels = sorted(r["_tier"] for r in tiers.select("_tier").distinct().collect())
    scored = None
    for level in levels:
        users = tiers.where(F.col("_tier") == level).select("user")
        recs = fitted.model.recommendForUserSubset(users, k + tier_base ** level)
        part = recs.select("user", F.explode("recommendations").alias("r")).select(
            "user", F.col("r.item").alias("item"),
            (F.col("r.rating") + F.lit(fitted.mean)).alias("predicted_rating"))
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return ratings.sparkSession.createDataFrame(
            [], "user_id string, movie_id string, predicted_rating double, rank int")
    unseen = scored.join(matrix.select("user", "item"), ["user", "item"], "left_anti")
    users = matrix.select("user", "user_id").distinct()
    items = matrix.select("item", "movie_id").distinct()
    ranked = unseen.withColumn("rank", F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("predicted_rating"), F.asc("item"))))
    return (ranked.where(F.col("rank") <= k).join(users, "user").join(items, "item")
            .select("user_id", "movie_id", F.col("predicted_rating").cast("double"),
                    F.col("rank").cast("int")))


def movie_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model on all parsed ratings and recommend ten unseen movies per user.

    Held-out accuracy of the same settings is measured by ``fit``.

    The rating matrix feeds the split, the fit and the recommendations, so
    it is written once to the shared checkpoint folder (cutting its lineage
    back to the raw lines) instead of being recomputed by each step.
    """
    checkpoint_root(spark)
    ratings = parse_ratings(load_table(spark, tables_dir, "rating_log")).kept
    matrix = rating_matrix(ratings).checkpoint()
    return recommend(fit_all(matrix), ratings, matrix=matrix)


def movie_similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten similar movies for each movie, for the pages of movies."""
    return similar_movies(parse_ratings(load_table(spark, tables_dir, "rating_log")).kept)


# DuckDB SQL stating the result: the ten movies whose ratings have the largest cosine with each movie's.
MOVIE_SIMILAR_MOVIES_SQL = f"""
WITH m AS (SELECT user_id, movie_id, avg(rating) AS r FROM ({RATING_PARSE_SQL}) GROUP BY user_id, movie_id),
n AS (SELECT movie_id, sum(r * r) AS s FROM m GROUP BY movie_id HAVING sum(r * r) > 0),
p AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.r * b.r) AS dot
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
c AS (SELECT p.movie_id, p.similar_id, floor(dot / sqrt(a.s * b.s) * 1000000 + 0.5) / 1000000 AS similarity
      FROM p JOIN n a ON a.movie_id = p.movie_id JOIN n b ON b.movie_id = p.similar_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id ASC) AS rank FROM c)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity FROM r WHERE rank <= 10
"""
