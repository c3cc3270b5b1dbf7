"""Schemas for job inputs and outputs. Schemas are never inferred from files.

``seq`` is a message's offset in its log and defines the arrival order. It may have gaps. Each log is numbered
independently, so a message also carries its ``origin``: the lineage of inputs it has passed through. Rows with
the same ``seq``, ``origin`` and ``doc_key`` are duplicates of one message.
"""

MESSAGE_ID = ("seq", "origin", "doc_key")
# ``turn`` is the sequence number of the delivery that appended the message to its log.
ARRIVAL_ORDER = ("turn", *MESSAGE_ID)

ORIGIN = "origin STRING"
MESSAGE_IDS = f"seq BIGINT, {ORIGIN}, doc_key STRING"
URIS = "seq BIGINT, doc_key STRING, uri STRING"
TEXTS = "seq BIGINT, doc_key STRING, text STRING"
RECORDS = "seq BIGINT, doc_key STRING, document STRUCT<text: STRING>"
ENVELOPES = "seq BIGINT, doc_key STRING, payload BINARY, payload_uri STRING"
REJECTIONS = f"seq BIGINT, doc_key STRING, uri STRING, reason STRING, {ORIGIN}"

DOCUMENT_COUNTS = f"seq BIGINT, doc_key STRING, document_count BIGINT, {ORIGIN}"
TERM_FREQUENCIES = (
    "seq BIGINT, term STRING, doc_key STRING, tf DOUBLE, document_count BIGINT"
)
SCORES = "seq BIGINT, doc_key STRING, term STRING, tf DOUBLE, document_count BIGINT, df BIGINT, tf_idf DOUBLE"
TOP_TERMS = "doc_key STRING, term STRING, tf_idf DOUBLE"
DOCUMENT_FREQUENCIES = "term STRING, df BIGINT"
CORPUS_SIZE = "document_count BIGINT, last_seq BIGINT"

LENGTHS = f"seq BIGINT, doc_key STRING, n_chars BIGINT, line STRING, {ORIGIN}"
INDEX = "doc_key STRING, seq BIGINT, text STRING"
INDEX_EXPORT = "id STRING, version BIGINT, text STRING"
