"""A small edge-case dataset for tests. All data, including the malformed texts and records, is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ...  ",
    "Café über naïve 日本語 текст 🌙",
    "a\u00a0b a\vb A\r\nB",
    'Don\'t (x@y.org), $3.50! "quoted" back\\slash \x00\x1f',
    "\ufeffmarked " + "long" * 500,
    "tide tide tide tide",
]
EDGE_CASE_KEYS = [None, "", "Key", "key", "key ", "a/b/", "line\nbreak", "\ue000", "𝔟"]
EDGE_CASE_OBJECT_KEYS = [
    "corpus",
    "corpus/",
    "corpus/a.txt",
    "corpus/a.txt/inner.txt",
    "corpus//double.txt",
    "corpus/../up.txt",
    "corpus/./here.txt",
    "corpus/_hidden.txt",
    "corpus/.hidden.txt",
    "corpus/a b%20+[1]#2~*?:.txt",
    "corpus/révisé_星.txt",
    "corpus/" + "星" * 200 + ".txt",
    "corpus/packed.txt.gz",
    "corpus/UPPER.TXT",
    "corpus-old/a.txt",
    "Corpus/a.txt",
    "/rooted.txt",
]
EDGE_CASE_BYTES = [
    None,
    b"",
    b"\xff\xfe bad \xed\xa0\x80 bytes \xf0\x9f\x8c",
    b"big words " * 500,
    "é".encode() * 2049,
]
EDGE_CASE_RECORDS = [
    b'{"text": "cut off',
    b'{"text": "trailing"} junk',
    b'{"text": "first"},{"text": "second"}',
    b'[{"text": "in a list"}]',
    b"{'text': 'single quotes'}",
    b'{"text": 7}',
    b'{"text": null}',
    b'{"text": {"text": "nested"}}',
    b'{"Text": "other case"}',
    b'{"text": "bad \xff byte"}',
    b' {"revision": [1], "text": "more \\u00e9 \\ud83c\\udf19 members"}\n',
    b"null",
]

_START = datetime(2024, 3, 20, 23, tzinfo=UTC)


def write_edge_case_dataset(output_dir: Path) -> None:
    """Write all tables as Parquet. In each log, one hot key, text and timestamp each cover about a third of rows."""
    sampler = _SkewedSampler()
    objects = [
        {
            "bucket": bucket,
            "object_key": key,
            "modified_at": sampler.instant(),
            "content": sampler.content(),
        }
        for bucket in ("library.example", "annex.example")
        for key in [
            *EDGE_CASE_OBJECT_KEYS,
            *(f"corpus/shelf-{i % 12}/{i}.txt" for i in range(20)),
        ]
    ]
    uris = [f"s3://{entry['bucket']}/{entry['object_key']}" for entry in objects]
    uris += [
        None,
        "",
        "s3://library.example",
        "s3://library.example/",
        "s3://library.example/gone",
        "file:///x",
    ]
    blobs = [
        {
            "payload_uri": f"s3://payloads.example/{i}",
            "written_at": sampler.instant(),
            "content": sampler.value(),
        }
        for i in range(40)
    ]
    payload_uris = [blob["payload_uri"] for blob in blobs[:30]] + [
        "s3://payloads.example/gone",
        "no uri",
    ]

    def make_envelope() -> dict:
        payload_uri = (
            sampler.mostly(payload_uris[0], payload_uris)
            if sampler.random() < 0.5
            else None
        )
        payload = (
            sampler.value() if payload_uri is None or sampler.random() < 0.1 else None
        )
        return {
            "topic": sampler.choice(["texts", "documents"] * 5 + [".."]),
            "payload": payload,
            "payload_uri": payload_uri,
        }

    tables = {
        "bucket_objects": [
            entry | {"size_bytes": len(entry["content"] or b"")} for entry in objects
        ],
        "payload_blobs": blobs,
        "uri_messages": sampler.log(
            150, lambda: {"topic": "uris", "uri": sampler.mostly(uris[2], uris)}
        ),
        "text_messages": sampler.log(
            200,
            lambda: {
                "topic": sampler.choice("ab"),
                "received_at": sampler.instant(),
                "text": sampler.text(),
            },
        ),
        "document_messages": sampler.with_copies(
            sampler.log(
                100,
                lambda: {
                    "document": (
                        None if sampler.random() < 0.1 else {"text": sampler.text()}
                    )
                },
            )
        ),
        "envelope_messages": sampler.with_copies(sampler.log(300, make_envelope)),
        "term_messages": sampler.log(
            300,
            lambda: {
                "doc_key": "notice",
                "term": sampler.word(),
                "tf": 0.5,
                "document_count": sampler.randint(1, 40),
            },
        ),
        "count_messages": sampler.with_copies(
            [
                {
                    "seq": seq,
                    "published_at": sampler.instant() + timedelta(days=1),
                    "document_count": sampler.randint(0, 60),
                }
                for seq in range(40)
            ]
        ),
        "subject_labels": [
            {
                "doc_key": sampler.key() or "unknown",
                "subject": sampler.choice([None, "sea", "sea", "sky"]),
            }
            for _ in range(90)
        ],
        "saved_searches": [
            {"search_id": search_id, "search_text": text}
            for search_id, text in enumerate(
                [
                    None,
                    "",
                    "?!",
                    "tide",
                    "TIDE, tide",
                    "tide",
                    "w1 tide w1",
                    "w2 unheard",
                ]
            )
        ],
        "discovery_runs": [
            {
                "run_id": run_id,
                "source_path": path,
                "key_filter": key_filter,
                "output_topic": topic,
            }
            for run_id, (path, key_filter, topic) in enumerate(
                [
                    ("s3://library.example/corpus", r"\.txt$", "uris"),
                    ("s3://library.example/corpus", r"\.txt$", "uris"),
                    ("s3://library.example/corpus/ré", None, "a/b=c"),
                    ("s3://annex.example", "", ""),
                    ("s3://annex.example/", "example", "007"),
                    ("s3://annex.example/", "(", "uris"),
                    ("s3:///corpus/", ".*", "uris"),
                    ("annex.example/corpus/", ".*", "uris"),
                ]
            )
        ],
        "documents": [{"doc_id": i * i, "text": sampler.text()} for i in range(60)],
    }
    for name, records in tables.items():
        sampler.shuffle(records)
        pq.write_table(pa.Table.from_pylist(records), output_dir / f"{name}.parquet")


class _SkewedSampler(random.Random):
    def __init__(self) -> None:
        super().__init__(7)

    def mostly(self, hot_value: object, candidates: list) -> object:
        return hot_value if self.random() < 1 / 3 else self.choice(candidates)

    def word(self) -> str:
        return self.mostly("tide", [f"w{int(self.paretovariate(0.4)) % 150}"])

    def text(self) -> str | None:
        random_text = " ".join(self.word() for _ in range(self.randint(1, 30)))
        return self.mostly(
            "the same copy of the same tide",
            [random_text, random_text, random_text, self.choice(EDGE_CASE_TEXTS)],
        )

    def key(self) -> str | None:
        return self.mostly(
            "hot", [*EDGE_CASE_KEYS, *(f"shelf-{i % 3}/{i}" for i in range(90))]
        )

    def instant(self) -> datetime:
        offset = timedelta(
            days=self.randrange(7),
            minutes=5 * self.randrange(24),
            microseconds=self.randrange(2),
        )
        return self.mostly(_START + timedelta(days=2), [_START + offset])

    def content(self) -> bytes | None:
        return (
            self.choice(EDGE_CASE_BYTES)
            if self.random() < 0.3
            else (self.text() or "").encode()
        )

    def value(self) -> bytes | None:
        return self.choice(
            [
                json.dumps({"text": self.text()}).encode(),
                self.choice(EDGE_CASE_RECORDS),
                self.content(),
            ]
        )

    def log(self, n_messages: int, make_fields: Callable[[], dict]) -> list[dict]:
        """Generate messages with ``seq`` values that are negative, dense or too large to store exactly in a double."""
        seqs = [self.choice([-(2**62), 0, 2**62]) + i for i in range(n_messages)]
        return [
            {"seq": seq, "sent_at": self.instant(), "doc_key": self.key()}
            | make_fields()
            for seq in seqs
        ]

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + [
            self.mostly(records[0], records) for _ in range(len(records) // 2)
        ]
