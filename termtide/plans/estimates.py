"""Approximate queries based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.operators.envelopes import value_sizes
from termtide.operators.scoring import explode_terms, idf
from termtide.operators.sketches import (
    CountMin,
    daily_term_sketches,
    heavy_hitters,
    approx_quantiles,
    estimate_daily_vocabulary,
)
from termtide.plans import inputs
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table
from termtide.sources.tables import write_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day, and estimate the daily and cumulative number of distinct terms."""
    sketches = daily_term_sketches(
        ensure_min_partitions(inputs.read_text_arrivals(spark, data_dir))
    )
    return estimate_daily_vocabulary(
        write_table(sketches, inputs.new_output_path(spark, "daily-sketches"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that make up at least 0.2% of the term-frequency log."""
    return heavy_hitters(
        read_table(spark, data_dir, "term_messages"), "term", share=0.002
    )


APPROX_FREQUENT_TERMS_SQL = """
SELECT term, count(*) AS estimated_count FROM term_messages
GROUP BY term HAVING 500 * count(*) >= (SELECT count(*) FROM term_messages)
"""


def approx_payload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size percentiles per topic, across both inline and offloaded payloads."""
    sizes = value_sizes(
        read_table(spark, data_dir, "envelope_messages"),
        inputs.blob_sizes(spark, data_dir),
    )
    return approx_quantiles(sizes, "topic", "n_bytes", permilles=[500, 900, 990, 999])


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bounded-size count-min sketch and use it to estimate each term's document frequency."""
    messages = inputs.read_text_arrivals(spark, data_dir)
    count_min = CountMin()
    postings = explode_terms(ensure_min_partitions(messages.select("text")))
    corpus_size = messages.count()
    sketch = write_table(
        count_min.build(postings), inputs.new_output_path(spark, "count-min")
    )
    estimated_doc_freq = F.least("count", F.lit(corpus_size)).alias("estimated_df")
    estimates = count_min.estimate(sketch, postings).select("term", estimated_doc_freq)
    return estimates.withColumn("idf", idf(corpus_size, "estimated_df"))
