"""Document records: structs with a single ``text`` field, serialized as UTF-8 JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accept only standard JSON, and lift the parser's limit of 20 million characters per string.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def as_record(text: Column) -> Column:
    """Wrap text in a record struct."""
    return F.struct(text.alias("text"))


def encode_record(text: Column) -> Column:
    """Serialize text as a UTF-8 encoded JSON record."""
    return F.to_json(as_record(text)).cast("binary")


def decode_record(value: Column) -> Column:
    """Return the text of an encoded record, or null if it is not a JSON object with a string ``text`` field.

    Spark's parser ignores trailing content after the first JSON value, so the value is wrapped in an array
    ending in a sentinel that is only reached if the value terminates cleanly. The sentinel holds the value's hash,
    so the input cannot forge it. The field is parsed as a variant because a string type would also accept numbers
    and objects.
    """
    sentinel = F.sha2(value, 256)
    framed = F.concat(
        F.lit("["),
        F.try_validate_utf8(value.cast("string")),
        F.lit(',{" end":"'),
        sentinel,
        F.lit('"}]'),
    )
    parsed = F.from_json(
        framed, "ARRAY<STRUCT<text: VARIANT, ` end`: VARIANT>>", _STRICT_JSON_OPTIONS
    )

    def extract_valid_text(items: Column) -> Column:
        text = F.get(items, 0)["text"]
        is_complete = (F.size(items) == 2) & (
            F.get(items, 1)[" end"].cast("string") == sentinel
        )
        return F.when(
            is_complete & (F.schema_of_variant(text) == "STRING"), text.cast("string")
        )

    return F.transform(F.array(parsed), extract_valid_text)[0]
