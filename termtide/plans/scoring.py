"""Queries that run the scoring job on each message format in batch, incremental and streaming modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.jobs.messages import MessageFormat
from termtide.jobs.score import ScoreJob, TermFrequencyJob, TermScoreJob
from termtide.operators.profiles import build_vocabulary
from termtide.operators.scoring import idf
from termtide.plans import inputs, sql
from termtide.plans.stages import REPAIR_STALE_COUNTS_SQL
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table
from termtide.sources.scratch import materialize
from termtide.streaming.replay import LogReplayer, replay
from termtide.streaming.runner import drain, read_table_stream

_SCORE = ("seq", "doc_key", "term", "tf_idf")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text against the corpus as of its arrival and write all four outputs."""
    return (
        _score(read_table(spark, data_dir, "text_messages"), MessageFormat())
        .scores.read()
        .select(*_SCORE)
    )


SCORE_TEXTS_SQL = f"{sql.TEXT_SCORES} SELECT seq, doc_key, term, tf_idf FROM scores"


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a log of document records, deduplicating redelivered messages."""
    job = _score(
        read_table(spark, data_dir, "document_messages"),
        MessageFormat(as_document=True),
    )
    return job.scores.read().drop("df")


SCORE_DOCUMENTS_SQL = f"""{sql.online_score_ctes(sql.RECORDS)}
SELECT seq, doc_key, term, tf, document_count, tf_idf FROM scores
"""


def score_offloaded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score texts from envelopes with inline or offloaded payloads."""
    msg_format = MessageFormat(payloads=inputs.blob_store(spark, data_dir))
    return (
        _score(inputs.read_topic_envelopes(spark, data_dir, inputs.TEXTS), msg_format)
        .scores.read()
        .select(*_SCORE)
    )


_RESTORED_TEXTS = f"""
    SELECT seq, doc_key, {sql.decode_utf8("value")} AS text FROM {sql.RESOLVED_ENVELOPES}
    WHERE topic = 'texts' AND doc_key IS NOT NULL AND (value IS NOT NULL OR payload_uri IS NULL)
"""
SCORE_OFFLOADED_TEXTS_SQL = f"{sql.online_score_ctes(_RESTORED_TEXTS)} SELECT seq, doc_key, term, tf_idf FROM scores"


def score_offloaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve, validate and score records from envelopes, and return each key's most important term."""
    msg_format = MessageFormat(
        as_document=True, payloads=inputs.blob_store(spark, data_dir)
    )
    return _score(
        inputs.read_topic_envelopes(spark, data_dir, inputs.DOCUMENTS), msg_format
    ).most_important_terms.read()


_RESTORED_RECORDS = f"""
    SELECT seq, doc_key, text FROM {sql.PARSED_RECORDS}
    WHERE text IS NOT NULL OR (payload IS NULL AND payload_uri IS NULL)
"""
SCORE_OFFLOADED_DOCUMENTS_SQL = f"""{sql.online_score_ctes(_RESTORED_RECORDS)}
SELECT doc_key, term, tf_idf FROM scores {sql.top_term_clause("doc_key")}
"""


def score_appended_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week in an incremental run, using only the first run's state and the new texts."""
    arrivals = inputs.read_text_arrivals(spark, data_dir)
    output_path = inputs.new_output_path(spark, "scores")
    cutoff_seq = (
        arrivals.filter(F.col("received_at") >= inputs.LAST_WEEK)
        .agg(F.min("seq"))
        .first()[0]
    )
    is_appended = F.lit(False) if cutoff_seq is None else F.col("seq") >= cutoff_seq
    ScoreJob(spark, output_path).apply(arrivals.filter(~is_appended), "first")

    resumed_job = ScoreJob(spark, output_path)
    resumed_job.apply(arrivals.filter(is_appended), "second")
    return resumed_job.scores.read_delivery("second").select(*_SCORE)


SCORE_APPENDED_TEXTS_SQL = f"""{SCORE_TEXTS_SQL}
WHERE seq >= (SELECT min(seq) FROM arrivals WHERE received_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00')
"""


def vocabulary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scorer's state from the full log and return each term's frequencies and current IDF."""
    arrivals = inputs.read_text_arrivals(spark, data_dir)
    vocabulary = materialize(build_vocabulary(ensure_min_partitions(arrivals)))
    job = ScoreJob(spark, inputs.new_output_path(spark, "scores"))
    job.restore(arrivals, vocabulary)
    return vocabulary.withColumn("idf", idf(job.state.corpus_size()))


VOCABULARY_SNAPSHOT_SQL = f"""{sql.TEXT_SCORES}
SELECT term, count(*) AS df, sum(term_count)::BIGINT AS occurrences, min(seq) AS first_seq, max(seq) AS last_seq,
       ln((SELECT count(*) FROM arrivals) / count(*)) AS idf
FROM scores GROUP BY term
"""


def stream_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of texts, persisting corpus size and document frequencies across batches and restarts."""
    job = ScoreJob(spark, inputs.new_output_path(spark, "scores"))
    replay(read_table(spark, data_dir, "text_messages"), job)
    return job.scores.read().select(*_SCORE)


STREAM_SCORE_TEXTS_SQL = SCORE_TEXTS_SQL


def stream_most_important_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each key's most important term from a stream of records, without retractions."""
    job = ScoreJob(
        spark, inputs.new_output_path(spark, "scores"), MessageFormat(as_document=True)
    )
    replay(read_table(spark, data_dir, "document_messages"), job)
    return job.most_important_terms.read()


STREAM_MOST_IMPORTANT_TERM_SQL = f"""{sql.online_score_ctes(sql.RECORDS)}
SELECT doc_key, term, tf_idf FROM scores {sql.top_term_clause("doc_key")}
"""


def stream_term_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of term-frequency records, repairing their stale corpus sizes."""
    job = TermScoreJob(spark, inputs.new_output_path(spark, "scores"))
    replay(read_table(spark, data_dir, "term_messages"), job)
    return job.scores.read().select(*_SCORE)


STREAM_TERM_SCORER_SQL = (
    f"SELECT seq, doc_key, term, tf_idf FROM ({REPAIR_STALE_COUNTS_SQL})"
)


def score_through_term_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer as two chained streaming jobs, where the second reads only the first's term frequencies."""
    output_path = inputs.new_output_path(spark, "scores")
    replayer = LogReplayer(spark)
    frequency_job = TermFrequencyJob(spark, output_path)
    score_job = TermScoreJob(spark, output_path)
    texts = replayer.stream(read_table(spark, data_dir, "text_messages"))
    for _ in replayer.releases():
        drain(frequency_job, texts)
        drain(
            score_job, read_table_stream(frequency_job.term_frequencies), publish=False
        )
    score_job.publish()
    return score_job.scores.read().select(
        "seq", "term", "doc_key", "tf", "document_count", "df", "tf_idf"
    )


SCORE_THROUGH_TERM_LOG_SQL = f"{sql.TEXT_SCORES} SELECT seq, term, doc_key, tf, document_count, df, tf_idf FROM scores"


def _score(messages: DataFrame, msg_format: MessageFormat) -> ScoreJob:
    job = ScoreJob(
        messages.sparkSession,
        inputs.new_output_path(messages.sparkSession, "scores"),
        msg_format,
    )
    job.apply(messages)
    return job
