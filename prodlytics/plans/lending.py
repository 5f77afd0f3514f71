"""Loan applicants: cleaning, loan purposes and who pays late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.functions.text import keyword_category
from prodlytics.operators.components import connected_components
from prodlytics.operators.ranks import exact_percentiles, group_medians, null_safe_join
from prodlytics.operators.shares import attach_row
from prodlytics.sources.sinks import materialize
from prodlytics.sources.tables import load

# Loan purposes by the lemmas they contain, checked in order.
PURPOSE_RULES = [
    ([["жил"]], "жилье"),
    ([["собственный"], ["недвижимость"]], "жилье"),
    ([["недвижимость"]], "коммерческая недвижимость"),
    ([["автомобиль"]], "автомобиль"),
    ([["образование"]], "образование"),
    ([["свадьба"]], "свадьба"),
]


def with_purpose_category(borrowers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``lemmas`` and ``category`` to borrowers that are unique by ``borrower_id``.

    Words missing from the lexicon stay as they are. Only ids and words pass through the joins.
    """
    words = borrowers.where("purpose IS NOT NULL").select("borrower_id", F.posexplode_outer(
        F.regexp_extract_all(F.lower("purpose"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("at", "word"))
    found = words.join(lexicon, "word", "left").withColumn("lemma", F.coalesce("lemma", "word"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "lemma")))
    lemmas = found.groupBy("borrower_id").agg(F.array_join(F.transform(in_order, lambda w: w["lemma"]), " ").alias("lemmas"))
    return borrowers.join(lemmas, "borrower_id", "left").withColumn("category", keyword_category("lemmas", PURPOSE_RULES))


def categorized_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower once, with the lemmas and the category of the loan purpose."""
    return with_purpose_category(load(spark, data_dir, "borrowers").dropDuplicates(["borrower_id"]),
                                 load(spark, data_dir, "lexicon"))


def purpose_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas and category of every borrower's loan purpose."""
    return categorized_borrowers(spark, data_dir).select("borrower_id", "lemmas", "category")


def clean_borrowers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write and return the table that default analysis uses.

    Unknown ages become the median of the income type, unknown incomes the median of the age band.
    """
    b = materialize(spark, categorized_borrowers(spark, data_dir)
                    .withColumn("age", F.when(F.col("age") != 0, F.col("age").cast("double")))
                    .withColumn("income", F.when(F.col("total_income") != 0, F.col("total_income"))), "borrowers")
    b = null_safe_join(b, group_medians(b, "age", ["income_type"], "usual_age"), ["income_type"], how="left")
    age = F.coalesce("age", "usual_age")
    b = b.withColumn("age", age).withColumn(
        "band", F.when(age >= 50, 3).when(age >= 30, 2).when(age > 18, 1))
    usual = group_medians(b.where("band IS NOT NULL"), "income", ["band"], "usual_income")
    b = b.join(F.broadcast(usual), "band", "left")  # three bands
    cleaned = b.select(
        "borrower_id", "age", F.coalesce("income", "usual_income").cast("long").alias("income"),
        F.coalesce(F.abs("days_employed").cast("long"), F.lit(0)).alias("days_employed"),
        F.when(F.col("gender") == "XNA", "M").otherwise(F.col("gender")).alias("gender"),
        F.lower("education").alias("education"), F.lower("family_status").alias("family_status"), "income_type",
        (F.col("children") != 0).alias("has_children"), F.col("category").alias("purpose_category"), "debt")
    return materialize(spark, cleaned, "borrowers_clean", output)


def default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers, late payers and their share per value of each segment.

    ``income_quarter`` runs from 1, the lowest incomes, to 4. Unknown values form a segment with
    a NULL ``value``.
    """
    cleaned = clean_borrowers(spark, data_dir)
    cuts = exact_percentiles(cleaned, "income", [0.25, 0.5, 0.75]).agg(F.array_sort(F.collect_list("value")).alias("cuts"))
    quarter = F.size(F.filter("cuts", lambda c: c < F.col("income"))) + 1
    b = attach_row(cleaned, cuts, "left").withColumn("income_quarter", F.when(F.col("income").isNotNull(), quarter))
    segments = ["has_children", "family_status", "education", "gender", "income_type", "income_quarter", "purpose_category"]
    long = b.select("debt", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("value")) for s in segments])).alias("s"))
    return long.groupBy("s.segment", "s.value").agg(
        F.count(F.lit(1)).alias("borrowers"), F.sum("debt").alias("late_payers"), F.avg("debt").alias("late_share"))


def close_spellings(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all texts of column ``text`` that differ by one inserted, deleted or replaced character.

    A text with a gap at some position stands for all texts that differ from each other only there. Every text is filed
    under its gaps: once with the character left out, and once as the text that lacks one. All texts of a file
    are close, so each is linked to the first of them, and no pairs are built.
    """
    gaps = F.expr("""concat(
        transform(sequence(0, char_length(text)), i -> xxhash64(i, text)),
        transform(filter(sequence(0, char_length(text) - 1), i -> i >= 0 AND i < char_length(text)),
                  i -> xxhash64(i, concat(substring(text, 1, i), substring(text, i + 2)))))""")
    filed = texts.select("text", F.explode(gaps).alias("gap"))
    first = filed.groupBy("gap").agg(F.min("text").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = filed.join(first, "gap").where("text <> first").select(F.col("first").alias("a"), F.col("text").alias("b")).distinct()
    return links.where(F.levenshtein("a", "b", 1) >= 0)  # hashes of gaps can be equal by chance


def purpose_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan purposes that differ by typing errors, with the most frequent spelling of each group as proposal."""
    words = F.regexp_extract_all(F.lower("purpose"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    purposes = load(spark, data_dir, "borrowers").select("borrower_id", F.array_join(words, " ").alias("text")).where("text <> ''")
    counts = materialize(spark, purposes.groupBy("text").agg(F.count_distinct("borrower_id").alias("borrowers")), "purpose_texts")
    groups = connected_components(spark, materialize(spark, close_spellings(counts), "close_purposes"))
    members = counts.join(groups.withColumnRenamed("node", "text"), "text")
    best = members.groupBy("component").agg(F.min(F.struct((-F.col("borrowers")).alias("rare"), "text")).alias("best"), F.count(F.lit(1)).alias("group_texts"))
    return members.join(best, "component").select("text", F.col("best.text").alias("proposal"), "borrowers", "group_texts")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PURPOSE_CATEGORIES_SQL = """
WITH b AS (SELECT DISTINCT borrower_id, purpose FROM borrowers),
w AS (SELECT borrower_id, unnest(regexp_extract_all(lower(purpose), '[\\p{L}\\p{N}]+')) AS word,
             generate_subscripts(regexp_extract_all(lower(purpose), '[\\p{L}\\p{N}]+'), 1) AS place FROM b),
l AS (SELECT borrower_id, string_agg(coalesce(lemma, w.word), ' ' ORDER BY place) AS found
      FROM w LEFT JOIN lexicon x ON x.word = w.word GROUP BY 1),
t AS (SELECT b.borrower_id, CASE WHEN purpose IS NOT NULL THEN coalesce(found, '') END AS lemmas
      FROM b LEFT JOIN l ON l.borrower_id = b.borrower_id)
SELECT *, CASE WHEN contains(lemmas, 'жил') OR contains(lemmas, 'собственный') AND contains(lemmas, 'недвижимость') THEN 'жилье'
               WHEN contains(lemmas, 'недвижимость') THEN 'коммерческая недвижимость'
               WHEN contains(lemmas, 'автомобиль') THEN 'автомобиль'
               WHEN contains(lemmas, 'образование') THEN 'образование'
               WHEN contains(lemmas, 'свадьба') THEN 'свадьба' END AS category
FROM t
"""

CLEAN_BORROWERS_SQL = "WITH c AS (" + PURPOSE_CATEGORIES_SQL + """),
b AS (SELECT DISTINCT * FROM borrowers),
a AS (SELECT b.*, coalesce(CAST(nullif(age, 0) AS DOUBLE),
                           median(nullif(age, 0)) OVER (PARTITION BY income_type)) AS full_age FROM b),
g AS (SELECT *, CASE WHEN full_age >= 50 THEN 3 WHEN full_age >= 30 THEN 2 WHEN full_age > 18 THEN 1 END AS band FROM a),
i AS (SELECT *, coalesce(nullif(total_income, 0), CASE WHEN band IS NOT NULL THEN
                median(nullif(total_income, 0)) OVER (PARTITION BY band) END) AS full_income FROM g)
SELECT i.borrower_id, full_age AS age, CAST(trunc(full_income) AS BIGINT) AS income,
       CAST(coalesce(trunc(abs(days_employed)), 0) AS BIGINT) AS days_employed,
       CASE WHEN gender = 'XNA' THEN 'M' ELSE gender END AS gender, lower(education) AS education,
       lower(family_status) AS family_status, income_type, children <> 0 AS has_children,
       category AS purpose_category, debt
FROM i JOIN c ON c.borrower_id = i.borrower_id
"""
