"""What visitors look at: attention per company and day, leading documents, unusual attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.operators.counts import visits_by_company
from filingpulse.operators.leaderboard import DEFAULT_K, top_companies

# The log's crawler flag: the seventh field after the document.
CRAWLER_FIELD = 6
CRAWLER = "1.0"


def company_attention_by_day(visits: DataFrame) -> DataFrame:
    """``(log_date, cik, visits, visitors, documents, crawler_visits)``; every count is exact.

    Spark groups by company, day and counted value first and adds up those
    groups afterwards, so the visits of one dominant company are spread over
    all tasks.
    """
    crawler = F.get("extra", F.lit(CRAWLER_FIELD)) == CRAWLER
    return visits.groupBy("log_date", "cik").agg(
        F.count("*").alias("visits"),
        F.count_distinct("ip").alias("visitors"),
        F.count_distinct("accession", "extension").alias("documents"),  # pairs with a null do not count
        F.count_if(crawler).alias("crawler_visits"),
    )


def leading_documents(visits: DataFrame, companies: int = DEFAULT_K, documents: int = DEFAULT_K) -> DataFrame:
    """``(company_rank, document_rank, cik, accession, extension, visits)`` of the most visited companies.

    The leading companies are found first; they are few by definition, so the
    second scan keeps only their visits before any document is counted.
    """
    leaders = top_companies(visits, companies).select("cik", F.col("rank").alias("company_rank"))
    counted = (
        visits.select("cik", "accession", "extension")
        .dropna(subset=["accession", "extension"])
        .join(F.broadcast(leaders), "cik")
        .groupBy("company_rank", "cik", "accession", "extension")
        .agg(F.count("*").alias("visits"))
    )
    order = Window.partitionBy("company_rank").orderBy(
        F.desc("visits"), F.desc("accession"), F.desc("extension")
    )
    ranked = counted.withColumn("document_rank", F.row_number().over(order)).where(F.col("document_rank") <= documents)
    return ranked.select("company_rank", "document_rank", "cik", "accession", "extension", "visits")


def company_attention_lift(live: DataFrame, history: DataFrame) -> DataFrame:
    """Each live company's share of live visits, beside and divided by its share of the history.

    Gives ``(cik, live_visits, history_visits, live_share, history_share, lift)``.
    ``lift`` is null for a company without earlier visits.
    """
    live_counts = visits_by_company(live).withColumnRenamed("visits", "live_visits")
    past_counts = visits_by_company(history).withColumnRenamed("visits", "history_visits")
    all_live = live_counts.agg(F.sum("live_visits")).scalar()
    all_past = past_counts.agg(F.sum("history_visits")).scalar()
    shares = (
        live_counts.join(past_counts, "cik", "left")
        .withColumn("history_visits", F.coalesce("history_visits", F.lit(0)))
        .withColumn("live_share", F.col("live_visits") / all_live)
        .withColumn("history_share", F.coalesce(F.try_divide("history_visits", all_past), F.lit(0.0)))
    )
    return shares.select(
        "cik",
        "live_visits",
        "history_visits",
        "live_share",
        "history_share",
        F.try_divide("live_share", "history_share").alias("lift"),
    )
