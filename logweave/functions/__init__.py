"""Column functions: time buckets, attribute text, search patterns and rendering."""

from logweave.functions.attributes import (
    attribute_map,
    attribute_text,
    attribute_tokens,
    attributes_json,
    attributes_match,
    parse_attributes,
    value_text,
)
from logweave.functions.text import like_pattern, like_pattern_column, message_matches
from logweave.functions.times import (
    bucket_start,
    ceil_minute,
    floor_micros,
    parse_argument_time,
    parse_entry_timestamp,
    parse_time_argument,
    truncate_minute,
    utc_literal,
)

__all__ = [
    "attribute_map",
    "attribute_text",
    "attribute_tokens",
    "attributes_json",
    "attributes_match",
    "bucket_start",
    "ceil_minute",
    "floor_micros",
    "like_pattern",
    "like_pattern_column",
    "message_matches",
    "parse_argument_time",
    "parse_attributes",
    "parse_entry_timestamp",
    "parse_time_argument",
    "truncate_minute",
    "utc_literal",
    "value_text",
]
