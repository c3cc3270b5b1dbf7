"""Helpers for object URIs, listing paths and key filters. Values are never escaped, trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object URI has a bucket and a key; a listing path has a bucket and an optional key prefix.
SCHEME = "s3://"
URI_PATTERN = r"(?s)\As3://([^/]+)/(.+)\z"
PATH_PATTERN = r"(?s)\As3://([^/]+)(?:/(.*))?\z"


def object_uri(
    bucket: Column | str = "bucket", object_key: Column | str = "object_key"
) -> Column:
    """Build an object URI from a bucket and key."""
    return F.concat(F.lit(SCHEME), bucket, F.lit("/"), object_key)


def split_uri(uri: Column | str) -> tuple[Column, Column]:
    """Split a URI into bucket and key. Both are null if the URI is malformed."""
    bucket, object_key = (
        F.nullif(F.regexp_extract(uri, URI_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return bucket, object_key


def split_path(path: Column | str) -> tuple[Column, Column]:
    """Split a listing path into bucket and key prefix. The bucket is null if the path is malformed."""
    return F.nullif(
        F.regexp_extract(path, PATH_PATTERN, 1), F.lit("")
    ), F.regexp_extract(path, PATH_PATTERN, 2)


def is_valid_filter(pattern: Column | str) -> Column:
    """Return whether the pattern compiles as a Java regular expression."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def parent_folder(key: Column | str) -> Column:
    """Return the key prefix up to and including the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(key, r"(?s)\A.*/", 0)


def ancestor_folders(key: Column | str) -> Column:
    """Return the empty prefix and every prefix of the key that ends in a slash."""
    depths = F.sequence(F.lit(0), F.regexp_count(key, F.lit("/")))

    def get_prefix(depth: Column) -> Column:
        prefix = F.call_function("substring_index", key, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    return F.transform(depths, get_prefix)
