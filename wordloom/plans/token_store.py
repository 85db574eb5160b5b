"""Stored line and word tables that monthly batches keep current.

Numbering and tokenizing the raw lines is most of the work of every analysis of the books. The store
does it once per line. A batch renumbers only the buckets of works that got new lines; the words of
their older lines are taken over as they are. Analyses then start from the stored words, or
from the counts per work, which carry the work's total and so need no exchange by work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.functions.text import words
from wordloom.operators.joins import small_side
from wordloom.operators.tokens import word_tokens
from wordloom.operators.weights import with_idf
from wordloom.plans.reference_sql import LINES_CTE, WORDS_CTE, with_ctes
from wordloom.session import scratch_path, stored
from wordloom.sources.bucket_store import BucketStore, buckets_for, new_folder
from wordloom.sources.lines import number_lines
from wordloom.sources.tables import read_table

TABLES = {
    "lines": "work_id long, line_id long, line_no long, linenumber long, month date, text string, words array<string>",
    "words": "work_id long, linenumber long, position long, word string",
    "counts": "work_id long, word string, n long, total long, first_month date",
    "works": "work_id long, total long",
}


def token_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketStore:
    """The store at ``path``, whether or not anything was written there yet."""
    return BucketStore(spark, path, "work_id", {n: StructType.fromDDL(c) for n, c in TABLES.items()}, buckets)


def add_lines(store: BucketStore, raw: DataFrame) -> None:
    """Merge raw lines into the store; lines that it holds already change nothing.

    A line that arrives late takes its place in the order and moves the lines after it.
    """
    placed = raw.dropna(subset=["work_id", "line_id", "line_no"])
    month = F.trunc("ingested_at", "MM").alias("month")
    batch = placed.select("work_id", "line_id", "line_no", month, "text", words("text").alias("words"))
    touched = store.touched(batch)
    known = store.read("lines", touched)
    touched = store.touched(batch.join(known.select("line_id"), "line_id", "left_anti"))
    if not touched:
        return
    old = store.read("lines", touched).select(*batch.columns)
    new = batch.where(store.bucket().isin(touched))
    folder = new_folder()
    lines = store.write(folder, "lines", number_lines(old.unionAll(new), chapters=False))
    store.write(folder, "words", word_tokens(lines, ["work_id", "linenumber"], position="position"), together=True)
    totals = store.write(folder, "works", lines.groupBy("work_id").agg(F.sum(F.size("words")).alias("total")))
    counts = word_tokens(lines, ["work_id", "month"]).groupBy("work_id", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min("month").alias("first_month")
    )
    store.write(folder, "counts", counts.join(small_side(totals.select("work_id", "total")), "work_id"))
    store.commit(folder, touched)


def batch_log(store: BucketStore) -> DataFrame:
    """One row per month and work with lines that arrived in it.

    ``(month, work_id, lines, words, new_words, total_words)``: what the batch added, the distinct
    words that the work lacked before, and its words after the batch. The log follows from the
    stored tables alone, so repeated batches cannot appear in it twice.
    """
    added = store.read("lines").groupBy("month", "work_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("words")).cast("long").alias("words")
    )
    new = store.read("counts").groupBy(F.col("first_month").alias("month"), "work_id").agg(F.count(F.lit(1)).alias("new_words"))
    so_far = Window.partitionBy("work_id").orderBy("month")  # one row per month
    return added.join(new, ["month", "work_id"], "left").select(
        "month",
        "work_id",
        "lines",
        "words",
        F.coalesce("new_words", F.lit(0)).alias("new_words"),
        F.sum("words").over(so_far).alias("total_words"),
    )


def stored_term_frequency(store: BucketStore) -> DataFrame:
    """Each word's count per work beside the work's total words and the word's share."""
    return store.read("counts").select("work_id", "word", "n", "total", (F.col("n") / F.col("total")).alias("term_frequency"))


def stored_tf_idf(store: BucketStore) -> DataFrame:
    """Tf-idf of every word in every work."""
    counts = store.read("counts").withColumn("tf", F.col("n") / F.col("total"))
    doc_freq = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("_doc_freq")), "document-counts")
    works = store.read("works").where("total > 0").count()
    return with_idf(counts, doc_freq, "word", works).select("work_id", "word", "n", "tf", "idf", "tf_idf")


def refresh_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Feed ``root``'s lines month by month into a fresh store and return its log."""
    raw = read_table(spark, root, "book_lines")
    store = token_store(spark, scratch_path(spark, "token-store"), buckets_for(raw.count()))
    month = F.trunc("ingested_at", "MM")
    for row in raw.select(month.alias("month")).distinct().orderBy("month").collect():
        add_lines(store, raw.where(month == F.lit(row.month)))
    return batch_log(store)


REFRESH_TOKEN_STORE_SQL = with_ctes(LINES_CTE, WORDS_CTE) + """
, months AS (SELECT work_id, linenumber, CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM lines),
dated AS (SELECT m.month, w.work_id, w.word FROM words w JOIN months m USING (work_id, linenumber)),
added AS (SELECT month, work_id, count(*) AS lines FROM months GROUP BY month, work_id),
spoken AS (SELECT month, work_id, count(*) AS words FROM dated GROUP BY month, work_id),
firsts AS (SELECT work_id, word, min(month) AS month FROM dated GROUP BY work_id, word),
fresh AS (SELECT month, work_id, count(*) AS new_words FROM firsts GROUP BY month, work_id)
SELECT month, work_id, lines, coalesce(words, 0) AS words, coalesce(new_words, 0) AS new_words,
       CAST(sum(coalesce(words, 0)) OVER (PARTITION BY work_id ORDER BY month) AS BIGINT) AS total_words
FROM added LEFT JOIN spoken USING (month, work_id) LEFT JOIN fresh USING (month, work_id)
"""
