"""Score jobs: compute online TF-IDF for incoming texts, carrying state across batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.base import Job, ValidatingJob
from termtide.jobs.messages import NO_KEY, PLAIN_TEXTS, MessageFormat, mark_rejected
from termtide.operators.blocks import add_prior_counts
from termtide.operators.joins import fits_broadcast
from termtide.operators.ranking import sum_per_key
from termtide.operators.scoring import OnlineScorer, top_term_per_arrival, top_terms
from termtide.operators.stale_counts import RecordScorer, bundle_records
from termtide.sources.origins import with_defaults
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import LogTable, MergedTable

# Suffixes appended to the scores output path to build the other output paths.
DOCUMENT_COUNTS_SUFFIX = "-document-counts"
TERM_FREQUENCIES_SUFFIX = "-term-frequencies"
MOST_IMPORTANT_TERM_SUFFIX = "-most-important-term"

_SNAPSHOT = "snapshot"
# Texts from different inputs may share a seq, so document_count breaks ties.
_RECORD_ORDER = ("turn", "seq", "origin", "document_count")


class ScorerState:
    """Scoring state persisted between batches: the ``corpus`` size and the document ``frequencies``."""

    def __init__(self, job: Job):
        self.corpus = MergedTable(
            job.spark,
            job.state_path("corpus"),
            schemas.CORPUS_SIZE,
            _get_latest_corpus_size,
        )
        sum_by_term = partial(sum_per_key, keys=["term"])
        self.frequencies = MergedTable(
            job.spark,
            job.state_path("frequencies"),
            schemas.DOCUMENT_FREQUENCIES,
            sum_by_term,
            key=["term"],
        )

    def corpus_size(self, before: str | None = None) -> int:
        """Return the current corpus size, or the size before the given batch."""
        if not self.corpus.folders(before):
            return 0
        return self.corpus.read(before).first()["document_count"] or 0

    def continue_tallies(self, counts_df: DataFrame, batch_id: str) -> DataFrame:
        """Add stored document frequencies to a batch's counts, merging state only for the terms in the batch."""
        stored_df = self.frequencies.read(
            before=batch_id, keys=counts_df.filter("before = 0").select("term")
        )
        return add_prior_counts(counts_df, "term", stored_df, "df")


class ScoreJob(ValidatingJob):
    """Scores texts ordered by batch, then by ``seq``, then by input.

    Appends to ``scores``, ``document_counts`` and ``term_frequencies``, updates ``top_terms`` and publishes
    them as ``most_important_terms``. Messages with a null key or an invalid value go to ``errors`` and are not
    counted. Later batches need only the stored ``state`` and never reread earlier texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        message_format: MessageFormat = PLAIN_TEXTS,
        strict: bool = False,
    ):
        super().__init__(spark, output, strict)
        self.scores = LogTable(spark, self.output, schemas.SCORES)
        self.document_counts = LogTable(
            spark, self.output + DOCUMENT_COUNTS_SUFFIX, schemas.DOCUMENT_COUNTS
        )
        self.term_frequencies = LogTable(
            spark, self.output + TERM_FREQUENCIES_SUFFIX, schemas.TERM_FREQUENCIES
        )
        self.top_terms = MergedTable(
            spark, self.state_path("top-terms"), schemas.TOP_TERMS, top_terms
        )
        self.most_important_terms = self._keyed_output(
            self.top_terms, MOST_IMPORTANT_TERM_SUFFIX, schemas.TOP_TERMS
        )
        self.state = ScorerState(self)
        self._form = message_format

    def logs(self) -> dict[str, LogTable]:
        return {
            "": self.scores,
            DOCUMENT_COUNTS_SUFFIX: self.document_counts,
            TERM_FREQUENCIES_SUFFIX: self.term_frequencies,
            MOST_IMPORTANT_TERM_SUFFIX: self.top_terms,
        }

    def restore(self, messages: DataFrame, vocabulary: DataFrame) -> None:
        """Initialize state from a snapshot of distinct messages and their ``term`` and ``df``, without scoring."""
        if self._begun.deliveries() not in ([], [_SNAPSHOT]):
            raise ValueError(f"{self.output} already has a state")
        self._begun.write(None, _SNAPSHOT)
        self._write_all(
            _SNAPSHOT,
            {
                self.state.frequencies: vocabulary,
                self.state.corpus: _compute_corpus_size(messages, 0),
            },
        )
        self._seen.write(with_defaults(messages), _SNAPSHOT)

    def _prepare(self, messages: DataFrame) -> DataFrame:
        return mark_rejected(self._form.decode(messages), "doc_key IS NULL", NO_KEY)

    def _write_accepted(
        self, df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        corpus_size = self.state.corpus_size(before=batch_id)
        with OnlineScorer(df, schemas.ARRIVAL_ORDER, corpus_size).held() as scorer:
            counts_df = scratch.materialize(scorer.tallies())
            cumulative_df = (
                self.state.continue_tallies(counts_df, batch_id)
                if corpus_size
                else counts_df
            )
            self._write_all(
                batch_id,
                {
                    self.scores: scorer.scores(cumulative_df),
                    self.document_counts: scorer.document_counts(),
                    self.state.corpus: _compute_corpus_size(df, corpus_size),
                    self.state.frequencies: _sum_frequency_increments(counts_df),
                },
            )
        # Derive the remaining tables from the written scores to avoid tokenizing the texts again.
        scores = self.scores.read_delivery(batch_id)
        top_terms_df = top_terms(top_term_per_arrival(scores, "doc_key"))
        self._write_all(
            batch_id, {self.term_frequencies: scores, self.top_terms: top_terms_df}
        )


class TermFrequencyJob(ValidatingJob):
    """Runs only the first scoring stage: counts documents and writes the records that ``TermScoreJob`` reads.

    Both stages take the same ``output`` as ``ScoreJob``. This stage stores its state and ``errors`` alongside
    ``term_frequencies``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        message_format: MessageFormat = PLAIN_TEXTS,
        strict: bool = False,
    ):
        super().__init__(spark, output.rstrip("/") + TERM_FREQUENCIES_SUFFIX, strict)
        self.term_frequencies = LogTable(spark, self.output, schemas.TERM_FREQUENCIES)
        self.document_counts = LogTable(
            spark, output.rstrip("/") + DOCUMENT_COUNTS_SUFFIX, schemas.DOCUMENT_COUNTS
        )
        self.state = ScorerState(self)
        self._form = message_format

    def logs(self) -> dict[str, LogTable]:
        return {
            DOCUMENT_COUNTS_SUFFIX: self.document_counts,
            TERM_FREQUENCIES_SUFFIX: self.term_frequencies,
        }

    def _prepare(self, messages: DataFrame) -> DataFrame:
        return mark_rejected(self._form.decode(messages), "doc_key IS NULL", NO_KEY)

    def _write_accepted(
        self, df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        corpus_size = self.state.corpus_size(before=batch_id)
        scorer = OnlineScorer(df, schemas.ARRIVAL_ORDER, corpus_size)
        self._write_all(
            batch_id,
            {
                self.term_frequencies: scorer.term_frequencies(),
                self.document_counts: scorer.document_counts(),
                self.state.corpus: _compute_corpus_size(df, corpus_size),
            },
        )


class TermScoreJob(Job):
    """Runs only the second scoring stage, on term-frequency records whose ``document_count`` may be stale.

    Records are ordered by ``seq`` and then by term, so records from the same text may share a ``seq``. Duplicates
    are counted again. The corpus size in ``scores`` and in the ``state`` is corrected to the maximum document count
    or document frequency seen so far.
    """

    drops_copies = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.scores = LogTable(spark, self.output, schemas.SCORES)
        self.top_terms = MergedTable(
            spark, self.state_path("top-terms"), schemas.TOP_TERMS, top_terms
        )
        self.most_important_terms = self._keyed_output(
            self.top_terms, MOST_IMPORTANT_TERM_SUFFIX, schemas.TOP_TERMS
        )
        self.state = ScorerState(self)

    def logs(self) -> dict[str, LogTable]:
        return {"": self.scores, MOST_IMPORTANT_TERM_SUFFIX: self.top_terms}

    def _prepare(self, messages: DataFrame) -> DataFrame:
        return bundle_records(
            messages.select(*_RECORD_ORDER, "term", "doc_key", "tf"), _RECORD_ORDER
        )

    def _write(self, df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        scorer = RecordScorer(df, _RECORD_ORDER)
        counts_df = scratch.materialize(scorer.tallies())
        scored_df = scorer.scores(
            self.state.continue_tallies(counts_df, batch_id),
            self.state.corpus_size(batch_id),
        )
        scored_df = scored_df.withColumn("document_count", F.col("n_effective"))
        self._write_all(
            batch_id,
            {
                self.scores: scored_df,
                self.state.frequencies: _sum_frequency_increments(counts_df),
            },
        )

        scores = self.scores.read_delivery(batch_id)
        corpus_size_df = _get_latest_corpus_size(
            scores.withColumnRenamed("seq", "last_seq")
        )
        self._write_all(
            batch_id,
            {
                self.state.corpus: corpus_size_df,
                self.top_terms: top_terms(
                    _select_top_score_candidates(scores, scratch)
                ),
            },
        )


def _select_top_score_candidates(
    scores: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return a superset of each key's top-scoring rows. A semi-join on a hash avoids sorting the other rows."""
    score_hash = F.xxhash64("doc_key", "tf_idf").alias("mark")
    top_hashes_df = scratch.materialize(
        scores.groupBy("doc_key")
        .agg(F.max("tf_idf").alias("tf_idf"))
        .select(score_hash)
    )
    if not fits_broadcast(top_hashes_df):
        return scores
    return (
        scores.select("*", score_hash)
        .join(F.broadcast(top_hashes_df), "mark", "left_semi")
        .drop("mark")
    )


def _sum_frequency_increments(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("term").agg(F.sum("inside").alias("df"))


def _compute_corpus_size(messages: DataFrame, prior_size: int) -> DataFrame:
    return messages.agg(
        (F.count("*") + prior_size).alias("document_count"),
        F.max("seq").alias("last_seq"),
    )


def _get_latest_corpus_size(sizes: DataFrame) -> DataFrame:
    return sizes.agg(
        F.max("document_count").alias("document_count"),
        F.max("last_seq").alias("last_seq"),
    )
