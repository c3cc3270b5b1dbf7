"""Shared fragments of the DuckDB reference SQL that defines the expected result of each exact query."""

from __future__ import annotations

# Patterns over hex-encoded UTF-8: a complete character, and the longest prefix of a truncated one.
_VALID_UTF8_PATTERN = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB]."
    "|(?:F0[9AB].|F[123][89AB].|F48.)[89AB].[89AB]."
)
_INVALID_UTF8_PATTERN = (
    "E0[AB].|E[1-9ABCEF][89AB].|ED[89].|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].)?|.."
)


def terms(text_expr: str) -> str:
    """Build an expression that tokenizes text by lowercasing, splitting on whitespace and trimming each token."""
    tokens = (
        rf"regexp_split_to_array(lower(coalesce({text_expr}, '')), '[ \t\n\x0B\f\r]+')"
    )
    trimmed = f"[regexp_replace(piece, '^[^a-z0-9]+|[^a-z0-9]+$', '', 'g') FOR piece IN {tokens}]"
    return f"[word FOR word IN {trimmed} IF word != '']"


def decode_utf8(bytes_expr: str) -> str:
    """Build an expression that decodes UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({bytes_expr}), '{_VALID_UTF8_PATTERN}|{_INVALID_UTF8_PATTERN}')"
    repaired = f"[if(regexp_full_match(unit, '{_VALID_UTF8_PATTERN}'), unit, 'EFBFBD') FOR unit IN {sequences}]"
    return f"coalesce(try(decode({bytes_expr})), decode(unhex(array_to_string({repaired}, ''))))"


def online_score_ctes(arrivals_query: str, order: str = "seq") -> str:
    """Build the ``arrivals`` and ``scores`` CTEs from a query with a ``text`` column."""
    return f"""
WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY {order}) AS document_count FROM ({arrivals_query})
), counts AS (
    SELECT document_count, term, count(*) AS term_count
    FROM (SELECT document_count, unnest({terms("text")}) AS term FROM arrivals) GROUP BY ALL
), scores AS (
    SELECT * EXCLUDE (text), tf * ln(document_count / df) AS tf_idf
    FROM arrivals JOIN (
        SELECT *, term_count / max(term_count) OVER (PARTITION BY document_count) AS tf,
               row_number() OVER (PARTITION BY term ORDER BY document_count) AS df
        FROM counts
    ) USING (document_count)
)"""


def top_term_clause(group_key: str) -> str:
    """Build a QUALIFY clause that keeps the highest-scoring term in each group."""
    return f"QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY tf_idf DESC, term DESC, document_count) = 1"


def keywords(n: int) -> str:
    """Extend ``WEIGHTS`` with a ``keywords`` CTE of the top ``n`` positively weighted terms per document."""
    return f"""{WEIGHTS}, keywords AS (
    SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY round(weight, 9) DESC, term DESC) AS place
    FROM weights WHERE weight > 0 QUALIFY place <= {n}
)"""


OBJECTS = (
    "(SELECT *, 's3://' || bucket || '/' || object_key AS uri FROM bucket_objects)"
)

LOADED_TEXTS = f"""(
    SELECT seq, doc_key, {decode_utf8("content")} AS text
    FROM uri_messages JOIN {OBJECTS} USING (uri) WHERE content IS NOT NULL
)"""

RESOLVED_ENVELOPES = """(
    SELECT *, coalesce(payload, content) AS value
    FROM (SELECT DISTINCT * FROM envelope_messages) LEFT JOIN payload_blobs USING (payload_uri)
)"""

PARSED_RECORDS = f"""(
    SELECT *, try(if(json_type(decode(value), '$.text') = 'VARCHAR', decode(value) ->> '$.text', NULL)) AS text
    FROM {RESOLVED_ENVELOPES} WHERE topic = 'documents' AND doc_key IS NOT NULL
)"""

RECORDS = "(SELECT DISTINCT seq, sent_at, doc_key, document.text FROM document_messages WHERE doc_key IS NOT NULL)"

TEXT_SCORES = online_score_ctes("SELECT * FROM text_messages WHERE doc_key IS NOT NULL")

WEIGHTS = f"""
WITH latest AS (
    SELECT doc_key, max(seq) AS seq, arg_max(text, seq) AS text
    FROM text_messages WHERE doc_key IS NOT NULL AND text IS NOT NULL GROUP BY ALL
), corpus AS (
    SELECT doc_key, seq, {terms("text")} AS words, count(*) OVER () AS size FROM latest
), postings AS (
    SELECT doc_key, seq, size, term, count(*) AS term_count
    FROM (SELECT * EXCLUDE (words), unnest(words) AS term FROM corpus) GROUP BY ALL
), weights AS (
    SELECT *, term_count / max(term_count) OVER (PARTITION BY doc_key) AS tf,
           count(*) OVER (PARTITION BY term) AS df, tf * ln(size / df) AS weight
    FROM postings
)"""
