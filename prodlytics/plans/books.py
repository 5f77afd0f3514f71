"""Reports of a book service: recent books, ratings, publishers, authors and heavy raters.

``books`` has one row per book with ``book_id``, ``author``, ``publisher``, ``pages`` and ``published``;
``ratings`` has ``book_id``, ``user_id`` and ``score``; ``reviews`` has ``book_id`` and ``user_id``.
Aggregates are taken per book and user before any join, so the joins see one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlytics.functions.numeric import safe_div


def count_after(books: DataFrame, date: str = "1995-01-01") -> DataFrame:
    """Number of books whose publication date is strictly after ``date``."""
    return books.where(F.col("published") > F.to_date(F.lit(date))).agg(F.count(F.lit(1)).alias("books"))


def rating_summary(books: DataFrame, ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings, mean score and reviews by raters of the same book, per book."""
    per_pair = ratings.groupBy("book_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("ns"))
    reviews = reviews.groupBy("book_id", "user_id").agg(F.count(F.lit(1)).alias("r"))
    counted = reviews.join(per_pair.select("book_id", "user_id"), ["book_id", "user_id"], "left_semi") \
        .groupBy("book_id").agg(F.sum("r").alias("reviews"))
    per_book = per_pair.groupBy("book_id").agg(F.sum("n").alias("ratings"), F.sum("s").alias("s"),
                                               F.sum("ns").alias("ns"))
    out = books.select("book_id").join(per_book, "book_id", "left").join(counted, "book_id", "left")
    return out.select("book_id", F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
                      safe_div("s", "ns").alias("avg_rating"),
                      F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"))


def top_publishers(books: DataFrame, min_pages: int = 25, k: int = 5) -> DataFrame:
    """The ``k`` publishers with most books over ``min_pages`` pages (filter per book)."""
    per = books.where(F.col("pages") > min_pages).groupBy("publisher").agg(F.count(F.lit(1)).alias("books"))
    top = per.orderBy(F.desc("books"), F.asc("publisher")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("books"), F.asc("publisher"))).alias("rank"),
                      "publisher", "books")


def top_author(books: DataFrame, ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """The author with the best mean of per-book mean scores over books with enough ratings."""
    per_book = ratings.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"))
    qual = per_book.where(F.col("n") >= min_ratings)
    per_author = qual.join(books.select("book_id", "author"), "book_id").groupBy("author").agg(
        F.count(F.lit(1)).alias("books"), F.avg("mean").alias("score"))
    return per_author.orderBy(F.desc("score"), F.asc("author")).limit(1).select("author", "books", "score")


def power_user_reviews(ratings: DataFrame, reviews: DataFrame, min_ratings: int = 500) -> DataFrame:
    """Mean review count of users with more than ``min_ratings`` ratings and any review."""
    heavy = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > min_ratings).select("user_id")
    per_user = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    j = per_user.join(heavy, "user_id", "left_semi")
    return j.agg(F.count(F.lit(1)).alias("users"), F.avg(F.col("reviews").cast("double")).alias("mean_reviews"))


def book_report(books: DataFrame, ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The five book reports in one long table ``(report, item, metric, value)``."""
    s = F.lit(None).cast("string")
    parts = [
        count_after(books).select(F.lit("count_after").alias("report"), s.alias("item"),
                                                  F.lit("books").alias("metric"),
                                                  F.col("books").cast("double").alias("value")),
        rating_summary(books, ratings, reviews).select(
            F.lit("rating_summary").alias("report"), F.col("book_id").cast("string").alias("item"),
            F.explode(F.array(F.struct(F.lit("ratings").alias("m"), F.col("ratings").cast("double").alias("v")),
                              F.struct(F.lit("avg_rating").alias("m"), F.col("avg_rating").alias("v")),
                              F.struct(F.lit("reviews").alias("m"), F.col("reviews").cast("double").alias("v"))
                              )).alias("x")).select("report", "item", F.col("x.m").alias("metric"),
                                                    F.col("x.v").alias("value")),
        top_publishers(books).select(
            F.lit("top_publishers").alias("report"), F.col("publisher").alias("item"),
            F.format_string("rank %d", "rank").alias("metric"), F.col("books").cast("double").alias("value")),
        top_author(books, ratings).select(F.lit("top_author").alias("report"),
                                                 F.col("author").alias("item"), F.lit("score").alias("metric"),
                                                 F.col("score").alias("value")),
        power_user_reviews(ratings, reviews).select(
            F.lit("power_user_reviews").alias("report"), s.alias("item"), F.lit("mean_reviews").alias("metric"),
            F.col("mean_reviews").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
