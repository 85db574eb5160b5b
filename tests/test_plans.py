"""Plan shapes that matter at scale: pruned scans, hash aggregation, partial top-k, broadcast word lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wordloom.operators.ranking import first_k, top_n
from wordloom.operators.weights import tf_idf
from wordloom.plans import frequency, lines, ngrams, sentiment
from wordloom.sources import corpus


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_tf_idf_reads_only_needed_columns_and_hash_aggregates(spark):
    # Tf-idf stores its counts, so the scan stands in the plan of the counts.
    df = frequency.work_word_counts(corpus.distinct_lines(spark, data_dir("sf0.001")))
    plan = _formatted(df)
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<line_id:bigint,work_id:bigint,text:string>" in plan
    assert "ingested_at" not in plan


def test_tf_idf_splits_the_rows_of_a_term_that_every_document_holds(spark, monkeypatch):
    """With tables too large to broadcast, adaptive execution must be able to split the hot term."""
    monkeypatch.setattr("wordloom.operators.weights.small_side", lambda df: df)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        documents = spark.range(200_000).select(F.col("id").alias("d"), F.lit(2).alias("n"))
        counts = documents.withColumn("t", F.lit("the")).unionAll(documents.withColumn("t", F.col("d").cast("string")))
        df = tf_idf(counts, "d", "t")
        assert df.where("t = 'the'").agg(F.count("*"), F.max("tf_idf")).first() == (200_000, 0.0)
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_line_ordered_queries_read_and_tokenize_the_text_once(spark):
    for query in (lines.corpus_lines, sentiment.sentiment_arc, ngrams.bigram_counts):
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # the static plan shows reused exchanges
        try:
            plan = _plan(query(spark, data_dir("sf0.001")))
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        scans = [line for line in plan.splitlines() if "FileScan" in line and "line_no" in line]
        assert sum("text:string" in line or "text#" in line for line in scans) == 1, query.__name__
        assert "ReusedExchange" in plan
        assert plan.count("regexp_extract_all(") <= 1, query.__name__


def test_ngrams_exchange_lines_not_single_words(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ngrams.bigram_counts(spark, data_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    cut = next(i for i, line in enumerate(plan) if "Generate posexplode" in line)
    above = [line for line in plan[:cut] if "Exchange" in line]
    assert len(above) == 1 and "bigram" in above[0]  # only the counted bigrams move after the cut


def test_overall_top_k_limits_each_task_before_the_single_partition(spark):
    plan = _plan(frequency.top_tf_idf_overall(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_top_k_with_ties_needs_no_window_over_all_rows(spark):
    numbers = spark.range(30_000).select((F.col("id") % 9_000).alias("v")).unionAll(spark.sql("select null"))
    for descending, kept in ((True, lambda v: v >= 8_333), (False, lambda v: v <= 599)):
        top = top_n(numbers, "v", 2_000 if descending else 2_400, descending=descending)
        assert "Window" not in _plan(top)
        want = sorted(v for v in (i % 9_000 for i in range(30_000)) if kept(v))
        assert sorted(r.v for r in top.collect()) == want


def test_first_k_limits_each_task_for_large_k(spark):
    numbers = spark.range(10_000).select((F.col("id") * 7919 % 10_007).alias("v"))
    top = first_k(numbers, [F.desc("v")], 2000)
    assert "TakeOrderedAndProject(limit=2000" in _plan(top)
    want = sorted((i * 7919 % 10_007 for i in range(10_000)), reverse=True)[:2000]
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(v, i + 1) for i, v in enumerate(want)]


def test_lexicon_is_broadcast_to_the_tokens(spark):
    plan = _plan(sentiment.sentiment_arc(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def test_small_side_broadcasts_only_below_its_bound(spark):
    from wordloom.operators.joins import small_side

    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.range(5).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = _plan(left.join(small_side(right, max_rows=10), "k"))
        unhinted = _plan(left.join(small_side(right, max_rows=2), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted


def test_repeated_lines_are_dropped_in_tasks_of_bounded_size(spark, monkeypatch):
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/book_lines.parquet").count()
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 100)
    distinct = corpus.distinct_lines(spark, root)
    before_exchange = _plan(distinct).split("Exchange hashpartitioning")[1]
    assert "HashAggregate" not in before_exchange
    assert distinct.rdd.getNumPartitions() == -(-rows // 100)


def test_words_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/book_lines.parquet").count()
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 100)
    counts = frequency.book_word_counts(spark, root)
    assert counts.rdd.getNumPartitions() == -(-rows // 100)
    plain = frequency.work_word_counts(corpus.distinct_lines(spark, root))
    assert counts.exceptAll(plain).count() == plain.exceptAll(counts).count() == 0


def test_lines_of_a_task_do_not_grow_with_the_table(spark, monkeypatch):
    def lines_per_task(rows):
        monkeypatch.setattr(corpus, "read_table", lambda *_: spark.range(rows))
        return rows / corpus.tasks_for_lines(spark, "")

    assert lines_per_task(16_000_000) == lines_per_task(1_600_000)
