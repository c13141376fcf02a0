"""Jobs that turn the rating topic into scores, likeness and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import ratings as ops
from tidewater.operators import recommend
from tidewater.operators.common import POSITION
from tidewater.session import new_run_dir
from tidewater.sources.tables import RATING_MESSAGES, read_table
from tidewater.sources.topic import table_stream
from tidewater.streaming.relay import PROGRESS_INTERVAL

__all__ = [
    "current_user_ratings",
    "movie_score_history",
    "similar_movies",
    "movie_recommendations",
    "movie_catalogue",
    "fair_movie_scores",
    "trending_movies",
    "rating_sessions",
]


def _current(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The current ratings of the whole topic, stored once for all that follows."""
    ops.current_ratings(ops.rating_events(read_table(spark, folder, RATING_MESSAGES))).write.parquet(path)
    return spark.read.parquet(path)


def current_user_ratings(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None, until_caught_up: bool = True):
    """Each user's current rating of each movie, kept up to date from the topic.

    The table is the keyed state of a stream, under ``state_dir``: a batch changes
    only the rows of its own users and movies, and a run with the same folder goes on
    where the last one stopped.  Returns the table's rows once caught up, or the
    running query otherwise; ``read_current_ratings`` reads the table at any time."""
    state_dir = state_dir or new_run_dir(spark, "current_user_ratings")
    stream = table_stream(spark, folder, RATING_MESSAGES, max_files_per_trigger)
    query = _keep(ops.current_ratings(ops.rating_events(stream)), state_dir, until_caught_up)
    return read_current_ratings(spark, state_dir) if until_caught_up else query


def _keep(groups: DataFrame, state_dir: str, until_caught_up: bool) -> StreamingQuery:
    """Run a grouped stream whose result is its own keyed state under ``state_dir``."""
    writer = groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
    if not until_caught_up:
        return writer.trigger(processingTime=PROGRESS_INTERVAL).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_current_ratings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The table of current ratings as of the last finished batch."""
    last = F.col("value").getField("max")
    return spark.read.format("statestore").load(state_dir).select(
        "key.user_id", "key.movie", last["rating"].alias("rating"), last["rated_at"].alias("rated_at"))


def movie_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's score by day, counting every user's latest rating only."""
    return ops.score_history(ops.rating_events(read_table(spark, folder, RATING_MESSAGES)))


def similar_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies whose users overlap most with its own."""
    return ops.similar_movies(_current(spark, folder, new_run_dir(spark, "similar_movies")), k)


def movie_recommendations(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Recommend ``k`` unrated movies to every user, and test the predictions.

    The recommendations are written to ``<out_dir>/recommendations``.  Returns each
    user's latest rating, which was not learnt from, with its prediction."""
    out_dir = out_dir or new_run_dir(spark, "movie_recommendations")
    current = _current(spark, folder, f"{out_dir}/current")
    held_out, known = recommend.hold_out_latest(current)
    tastes = recommend.learn(known, current, f"{out_dir}/tastes")
    recommend.recommend(tastes, current, k).write.parquet(f"{out_dir}/recommendations")
    return recommend.predict(tastes, held_out.select("user_id", "movie", "rating"))


def movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The title to show, lead actor and formats of every rated movie."""
    return ops.movie_catalogue(read_table(spark, folder, RATING_MESSAGES))


def fair_movie_scores(spark: SparkSession, folder: str, penalty: float = 5.0) -> DataFrame:
    """Movie scores with strict and generous raters evened out."""
    path = new_run_dir(spark, "fair_movie_scores")
    return ops.fair_scores(_current(spark, folder, f"{path}/current"), path, penalty)


def trending_movies(spark: SparkSession, folder: str, k: int = 10, hours: int = 24, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None, until_caught_up: bool = True):
    """The ``k`` movies that most users rated in the ``hours`` before each full hour.

    The stream keeps who rated which movie in which hour as keyed state under
    ``state_dir``, so late ratings count in full, and a run with the same folder goes
    on where the last one stopped.  Returns the lists once caught up, or the running
    query otherwise; ``read_trending`` reads the lists at any time."""
    state_dir = state_dir or new_run_dir(spark, "trending_movies")
    stream = table_stream(spark, folder, RATING_MESSAGES, max_files_per_trigger)
    query = _keep(ops.hourly_raters(ops.rating_events(stream)), state_dir, until_caught_up)
    return read_trending(spark, state_dir, k, hours) if until_caught_up else query


def read_trending(spark: SparkSession, state_dir: str, k: int = 10, hours: int = 24) -> DataFrame:
    """The lists of ``trending_movies`` as of the last finished batch."""
    return ops.trending(spark.read.format("statestore").load(state_dir).select("key.*"), k, hours)


def rating_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None, until_caught_up: bool = True):
    """Each user's ratings in sessions without a pause of ``gap_seconds``.

    The stream keeps every rating once as keyed state under ``state_dir``, so a late
    one can still join two sessions, and a run with the same folder goes on where the
    last one stopped.  Returns the sessions once caught up, or the running query
    otherwise; ``read_sessions`` reads them at any time."""
    state_dir = state_dir or new_run_dir(spark, "rating_sessions")
    stream = table_stream(spark, folder, RATING_MESSAGES, max_files_per_trigger)
    once = ops.rating_events(stream).groupBy(*POSITION, "user_id", "rated_at", "movie").agg(F.count("*").alias("reads"))
    query = _keep(once, state_dir, until_caught_up)
    return read_sessions(spark, state_dir, gap_seconds) if until_caught_up else query


def read_sessions(spark: SparkSession, state_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """The sessions of ``rating_sessions`` as of the last finished batch."""
    return ops.sessions(spark.read.format("statestore").load(state_dir).select("key.*"), gap_seconds)
