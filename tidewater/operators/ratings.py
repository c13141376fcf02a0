"""What users think of movies: ratings taken from the topic's payloads.

A rating is a message that is a valid record with a string ``movie``, an integer
``user_id`` within BIGINT and a number ``rating`` from 1.0 to 5.0.  Movies are
compared by their title in Unicode NFC, without white space at its ends, with one
space for each inner run of white space, in lower case.

A user has one opinion of a movie: the latest rating, by broker time and then by
topic position.  "Latest" is a max over an ordered struct, which Spark combines
before the shuffle, so neither a hot movie nor a busy user overloads a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.text import movie_key, non_ascii, tidy_text, utc_date, utc_floor
from tidewater.operators.common import POSITION
from tidewater.session import new_run_dir

RATING_FIELDS = ["movie", "user_id", "rating"]


def rating_events(messages: DataFrame, texts: list[str] | None = None) -> DataFrame:
    """(position, rated_at, user_id, movie, rating) of every row that is a rating.
    Rows read twice stay; ``distinct`` drops them.  With ``texts``, also ``title``, the
    movie as it was written, and these fields where they are strings."""
    rows = messages.select(*POSITION, F.col("timestamp").alias("rated_at"), "value")
    found = J.with_field_types(J.valid_message_records(rows), RATING_FIELDS + (texts or []))
    is_rating = J.field_is_string("movie") & J.field_is_bigint("user_id") & J.field_double("rating").between(1.0, 5.0)
    return J.keep_rows(found, F.coalesce(is_rating, F.lit(False))).select(
        *POSITION, "rated_at", J.field_bigint("user_id").alias("user_id"),
        movie_key(J.field_string("movie")).alias("movie"), J.field_double("rating").alias("rating"),
        *([J.field_string("movie").alias("title")] if texts else []), *[J.field_string(t).alias(t) for t in texts or []])


def latest() -> Column:
    """The latest rating of a group of events, with the order that makes it so."""
    return F.max(F.struct("rated_at", *POSITION, "rating"))


def current_ratings(events: DataFrame) -> DataFrame:
    """(user_id, movie, rating, rated_at): each user's latest rating of each movie."""
    return (events.groupBy("user_id", "movie").agg(latest().alias("last"))
            .select("user_id", "movie", "last.rating", "last.rated_at"))


def score_history(events: DataFrame) -> DataFrame:
    """(movie, day, new_ratings, users, score) for every UTC day on which a movie was
    rated: the mean of each user's latest rating by the end of that day.

    A day changes a movie's totals by the ratings that it adds less those that it
    replaces, so the history is a running sum over one small row for each movie and
    day.  Sums are decimal, so that taking a rating out again leaves no trace."""
    daily = (events.distinct().withColumn("day", utc_date(F.col("rated_at")))
             .groupBy("user_id", "movie", "day").agg(F.count("*").alias("messages"), latest().alias("last"))
             .withColumn("rating", F.col("last.rating").cast("decimal(20,17)")))
    before = F.lag("rating").over(Window.partitionBy("user_id", "movie").orderBy("day"))
    changes = (daily.withColumn("before", before).groupBy("movie", "day").agg(
        F.sum("messages").alias("new_ratings"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.sum(F.col("rating") - F.coalesce("before", F.lit(0).cast("decimal(20,17)"))).alias("change")))
    so_far = Window.partitionBy("movie").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("users", F.sum("new_users").over(so_far))
            .withColumn("total", F.sum("change").over(so_far))
            .select("movie", "day", "new_ratings", "users", (F.col("total").cast("double") / F.col("users")).alias("score")))


# Movies of one user that are paired in one row.  Users with more have their
# movies cut into parts, and every two parts meet in a row of their own.
PART_MOVIES = 256


def similar_movies(current: DataFrame, k: int = 10) -> DataFrame:
    """(movie, place, other_movie, shared_users, similarity): for every movie the ``k``
    others with the largest share of common users among the users of either.

    Ties go to the smaller title.  A movie that shares no user has no row.  A user's
    movies make many pairs, so these are counted by short ids instead of titles."""
    path = new_run_dir(current.sparkSession, "movie_ids")
    # Stored, so that a task that runs again sees the same ids.
    (current.groupBy("movie").agg(F.count("*").alias("users"))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(path))
    movies = current.sparkSession.read.parquet(path)
    rated = current.select("user_id", "movie").join(movies.select("movie", "id"), "movie").select("user_id", "id")
    sizes = (current.groupBy("user_id").agg(F.count("*").alias("n")).where("n > 1")
             .select("user_id", F.ceil(F.col("n") / PART_MOVIES).cast("int").alias("parts")))
    lists = (rated.join(sizes, "user_id")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("user_id", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
             .agg(F.collect_list(F.struct("part", "id")).alias("movies")))
    # Within one part all pairs count, between two parts only those across.
    pairs = (lists.select("a", "b", "movies", F.explode("movies").alias("one"))
             .select("a", "b", "one", F.explode("movies").alias("two"))
             .where("one.id < two.id and (a = b or one.part != two.part)")
             .groupBy(F.col("one.id").alias("one"), F.col("two.id").alias("two"))
             .agg(F.count("*").alias("shared_users")))
    either = F.col("users_one") + F.col("users_two") - F.col("shared_users")
    found = (pairs.join(movies.withColumnsRenamed({"id": "one", "movie": "movie_one", "users": "users_one"}), "one")
             .join(movies.withColumnsRenamed({"id": "two", "movie": "movie_two", "users": "users_two"}), "two")
             .withColumn("similarity", F.col("shared_users") / either)
             .select("shared_users", "similarity", F.explode(F.array(
                 F.struct(F.col("movie_one").alias("movie"), F.col("movie_two").alias("other_movie")),
                 F.struct(F.col("movie_two").alias("movie"), F.col("movie_one").alias("other_movie")))).alias("pair")))
    by_likeness = Window.partitionBy("movie").orderBy(F.desc("similarity"), "other_movie")
    return (found.select("pair.*", "shared_users", "similarity")
            .withColumn("place", F.row_number().over(by_likeness)).where(F.col("place") <= k)
            .select("movie", "place", "other_movie", "shared_users", "similarity"))


def tidy(text: Column) -> Column:
    """``movie_key`` without the change of case."""
    plain = F.btrim(F.regexp_replace(text, r"[\t-\r\x1c-\x20]+", " "))
    return F.when(non_ascii(text), tidy_text(F.when(non_ascii(text), text))).otherwise(plain)


def movie_catalogue(messages: DataFrame) -> DataFrame:
    """(movie, title, actor, formats, ratings) of every rated movie: its most frequent
    spelling and actor, the smaller text on a tie, and all its formats in order.

    Spellings, actors and formats are counted before anything is compared, so a
    movie with very many ratings is still only a few rows."""
    events = rating_events(messages, ["format", "actor"]).distinct()
    spelled = events.select("movie", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), tidy(F.col(column)).alias("text"))
        for kind, column in (("title", "title"), ("actor", "actor"), ("format", "format"))])).alias("fact"))
    counts = (spelled.select("movie", "fact.*").where("text is not null and (kind = 'title' or text != '')")
              .groupBy("movie", "kind", "text").agg(F.count("*").alias("n")))
    # The smallest struct is the most frequent text, then the first one.
    best = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("rarity"), "text")))["text"]
    return counts.groupBy("movie").agg(
        best("title").alias("title"), best("actor").alias("actor"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "format", F.col("text")))).alias("formats"),
        F.sum(F.when(F.col("kind") == "title", F.col("n"))).alias("ratings"))


def fair_scores(current: DataFrame, path: str, penalty: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """(movie, users, score): the mean rating plus what sets the movie apart once strict
    and generous users are evened out.

    Users and movies each get an offset from the mean; the offsets minimise the squared
    errors plus ``penalty`` times the squared offsets.  Given the movies' offsets the
    best ones of users are plain averages, and the other way round, so the two take
    turns until no score moves by more than ``tolerance``.  ``path`` is a new folder."""
    spark = current.sparkSession
    mean = current.agg(F.avg("rating")).first()[0] or 0.0
    movies = current.groupBy("movie").agg(F.count("*").alias("users"), F.lit(0.0).alias("offset"))
    for turn in range(1000):
        moved = current.select("user_id", "movie", (F.col("rating") - mean).alias("rest"))
        users = (moved.join(movies, "movie").groupBy("user_id")
                 .agg((F.sum(F.col("rest") - F.col("offset")) / (F.count("*") + penalty)).alias("taste")))
        (moved.join(users, "user_id").groupBy("movie")
         .agg(F.count("*").alias("users"), (F.sum(F.col("rest") - F.col("taste")) / (F.count("*") + penalty)).alias("now"))
         .join(movies.select("movie", "offset"), "movie").write.parquet(f"{path}/turn-{turn}"))
        found = spark.read.parquet(f"{path}/turn-{turn}")
        step = found.agg(F.max(F.abs(F.col("now") - F.col("offset")))).first()[0] or 0.0
        movies = found.select("movie", "users", F.col("now").alias("offset"))
        if step <= tolerance:
            break
    return movies.select("movie", "users", (F.lit(mean) + F.col("offset")).alias("score"))


def hourly_raters(events: DataFrame) -> DataFrame:
    """(movie, hour, user_id) with the number of rows: who rated which movie in which
    UTC hour."""
    # The state of a stream names its keys by these columns.
    return (events.withColumn("hour", utc_floor(F.col("rated_at"), "hour"))
            .groupBy("movie", "hour", "user_id").agg(F.count("*").alias("n")))


def trending(raters: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """(window_end, place, movie, users): the ``k`` movies with the most different users
    in the ``hours`` before every full hour, from ``hourly_raters``.

    A user counts in every window that ends up to ``hours`` after one of the ratings.
    These windows form stretches, which go on while the next rating is at most ``hours``
    away.  So a movie gains a user where a stretch starts and loses one after its end,
    and its users are a running sum over one small row for each such hour."""
    hour, by_hour = 3_600_000_000, Window.partitionBy("movie", "user_id").orderBy("hour")
    rated = (raters.select("movie", "user_id", F.expr(f"unix_micros(hour) div {hour}").alias("hour"))
             .withColumns({"before": F.lag("hour").over(by_hour), "after": F.lead("hour").over(by_hour)}))
    starts = F.col("before").isNull() | (F.col("hour") - F.col("before") > hours)
    ends = F.col("hour").isNotNull() & (F.col("after").isNull() | (F.col("after") - F.col("hour") > hours))
    changes = (rated.select("movie", F.inline(F.array(
        F.struct((F.col("hour") + 1).alias("at"), F.when(starts, 1).alias("change")),
        F.struct((F.col("hour") + 1 + hours).alias("at"), F.when(ends, -1).alias("change")))))
        .where("change is not null").groupBy("movie", "at").agg(F.sum("change").alias("change")))
    # Ratings without a time share one window of their own, whose end is null.
    by_time = Window.partitionBy("movie", F.isnull("at")).orderBy("at")
    counts = (changes.withColumns({"users": F.sum("change").over(by_time), "next": F.lead("at").over(by_time)})
              .where("users > 0")
              .select("movie", "users", F.explode_outer(F.sequence("at", F.col("next") - 1)).alias("end"))
              .select("movie", "users", F.timestamp_micros(F.col("end") * hour).alias("window_end")))
    by_users = Window.partitionBy("window_end").orderBy(F.desc("users"), "movie")
    return (counts.withColumn("place", F.row_number().over(by_users)).where(F.col("place") <= k)
            .select("window_end", "place", "movie", "users"))


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(user_id, started_at, ended_at, ratings, movies): each user's ratings, cut where
    two neighbours lie ``gap_seconds`` or more apart.

    ``events`` has one row for each rating message (user_id, rated_at, movie)."""
    by_time = Window.partitionBy("user_id").orderBy("rated_at")
    apart = F.unix_micros("rated_at") - F.unix_micros(F.lag("rated_at").over(by_time)) >= gap_seconds * 1_000_000
    # Rows of one instant are peers, so all of them see the same number of cuts.
    numbered = events.withColumn("cut", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("cut").over(by_time))
    return (numbered.groupBy("user_id", "session", "movie")
            .agg(F.min("rated_at").alias("first"), F.max("rated_at").alias("last"), F.count("*").alias("n"))
            .groupBy("user_id", "session").agg(
                F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                F.sum("n").alias("ratings"), F.count("*").alias("movies")).drop("session"))
