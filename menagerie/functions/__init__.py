"""Column expressions used across the jobs; all run inside the JVM."""

from menagerie.functions.json_values import (
    is_json_object, json_int, json_string, json_text, json_typed, parse_whole_json, strict_json_int,
)
from menagerie.functions.urls import last_integer, url_id, url_resource
from menagerie.functions.paths import object_bucket, object_key, object_stem
from menagerie.functions.history import pluck_present, valid_from_entries
from menagerie.functions.values import null_to_zero, positional_columns, row_total, sentinel_fallback

__all__ = [
    "is_json_object", "json_int", "json_string", "json_text", "json_typed", "parse_whole_json", "strict_json_int",
    "last_integer", "url_id", "url_resource",
    "object_bucket", "object_key", "object_stem",
    "pluck_present", "valid_from_entries",
    "null_to_zero", "positional_columns", "row_total", "sentinel_fallback",
]
