"""Column functions against plain-Python models."""

import datetime as dt
import decimal
import json
import math
import os
import random
import re
import struct

import pytest
from pyspark.sql import functions as F
from logweave.functions.attributes import attribute_text, attribute_tokens, parse_attributes
from logweave.functions.attributes import number_text as shortest
from logweave.functions.text import like_pattern, like_pattern_column, message_matches, plain_needle
from logweave.functions.times import bucket_start, parse_argument_time, parse_entry_timestamp, parse_time_argument
from logweave.operators.ingest import log_id
from logweave.plans import log_jobs
from logweave.session import configure


def number_text(x) -> str:
    """Shortest decimal that reads back as the same double, no exponent."""
    value = float(x)
    if value == 0:
        return "0"
    text = format(decimal.Decimal(repr(value)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def value_text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return number_text(v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attribute_rows_and_tokens_match_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got_rows = {(r["id"], r["key"], r["value_text"]) for r in log_jobs.attribute_rows(spark, root).collect()}
    got_tokens = {r["id"]: r["tokens"] for r in log_jobs.attribute_token_arrays(spark, root).collect()}
    want_rows, want_tokens = set(), {}
    for r in log_jobs.stored_logs(spark, root).select("id", "attributes").collect():
        attrs = json.loads(r["attributes"])
        for k, v in attrs.items():
            want_rows.add((r["id"], k, value_text(v)))
        tokens = [f"{len(k)}:{k}={value_text(attrs[k])}" for k in sorted(attrs)]
        want_tokens[r["id"]] = tokens or None
    assert got_rows == want_rows
    assert got_tokens == want_tokens


def test_number_text_forms(spark):
    configure(spark)
    # Made-up attribute objects covering the number spellings.
    texts = ['{"a": 1.50}', '{"a": 2.0}', '{"a": 1e3}', '{"a": 0.0000001}', '{"a": -0.0}', '{"a": 123}',
             '{"a": 15e-1}', '{"a": "1.50"}', '{"a": true}', '{"a": 12.125}']
    df = spark.createDataFrame([(t,) for t in texts], "attributes string")
    got = [r[0]["a"] for r in df.select(attribute_text(parse_attributes(F.col("attributes")))).collect()]
    assert got == ["1.5", "2", "1000", "0.0000001", "0", "123", "1.5", "1.50", "true", "12.125"]


def test_numbers_take_the_fewest_digits(spark):
    configure(spark)
    draw = random.Random(4)
    numbers = [2e23, 8.41e21, 1e23, 5e-324, 1.7976931348623157e308, 2.2250738585072014e-308, 1e-310, 9007199254740993.0, 0.1 + 0.2, -2e-3, 123456789012345680.0]
    numbers += [struct.unpack("<d", draw.randbytes(8))[0] for _ in range(2000)] + [round(draw.uniform(-1e6, 1e6), draw.randrange(9)) for _ in range(500)]
    numbers = [x for x in numbers if math.isfinite(x)]
    df = spark.createDataFrame([(x,) for x in numbers], "x double").coalesce(1)
    assert [r[0] for r in df.select(shortest(F.col("x"))).collect()] == [number_text(x) for x in numbers]


def test_tokens_keep_keys_apart(spark):
    configure(spark)
    df = spark.createDataFrame([('{"a=b": "c"}',), ('{"a": "b=c"}',), ("{}",), ('{"🔑": "x", "b": 1}',)], "attributes string")
    got = [r[0] for r in df.select(attribute_tokens(attribute_text(parse_attributes(F.col("attributes"))))).collect()]
    assert got == [["3:a=b=c"], ["1:a=b=c"], None, ["1:b=1", "1:🔑=x"]]


def like_model(message: str, q: str) -> bool:
    """LIKE of ``%q%`` with % and _ wildcards and backslash escapes."""
    pattern = "%" + q + "%"
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), message, re.S) is not None


MESSAGES = ["cache_miss on shard 1", "CACHE MISS", "cache-miss", "deadlock", "dead\\lock", "disk 90% full",
            "a\nb", " ", "x%y", "ends%"]
TEXTS = ["cache_miss", "cache\\_miss", "dead\\lock", "90%", "", "%", "_", "a_b", "x\\%y", "ends\\", "DEAD"]


def test_message_search_matches_model(spark):
    configure(spark)
    rows = [(m, q) for m in MESSAGES for q in TEXTS]
    df = spark.createDataFrame(rows, "message string, q string")
    got = df.select(
        message_matches(F.col("message"), F.col("q")).alias("by_column"),
        F.when(plain_needle(F.col("q")).isNotNull(), F.instr(F.lower("message"), plain_needle(F.col("q"))) > 0)
        .otherwise(F.ilike(F.col("message"), like_pattern_column(F.col("q"))))
        .alias("by_needle"),
    ).collect()
    for (message, q), row in zip(rows, got, strict=True):
        want = like_model(message.lower(), q.lower())
        assert row["by_column"] == want, (message, q)
        assert row["by_needle"] == want, (message, q)
        assert spark.createDataFrame([(message,)], "message string").select(
            message_matches(F.col("message"), q)
        ).first()[0] == want


def test_like_pattern_drops_needless_escapes():
    assert like_pattern("dead\\lock") == "%deadlock%"
    assert like_pattern("cache\\_miss") == "%cache\\_miss%"
    assert like_pattern("a\\\\b") == "%a\\\\b%"


ENTRY_TIMES = {
    "2026-08-20T09:59:00.000Z": dt.datetime(2026, 8, 20, 9, 59),
    "2026-08-20T10:00Z": dt.datetime(2026, 8, 20, 10, 0),
    "2026-08-20T10:00:00.1234567Z": dt.datetime(2026, 8, 20, 10, 0, 0, 123456),
    "1999-12-31T23:59:59Z": dt.datetime(1999, 12, 31, 23, 59, 59),
    "2026-02-30T10:00:00Z": None,
    "2026-08-20T11:59:00+02:00": None,
    "2026-08-20": None,
    "2026-08-20 10:00:00Z": None,
    "2026-08-20T10:00:00": None,
    "2026-08-20T24:00:00Z": None,
    "2026-08-20T10:00:00Z\n": None,
    " 2026-08-20T10:00:00Z": None,
}


def test_entry_timestamps(spark):
    configure(spark)
    df = spark.createDataFrame([(k,) for k in ENTRY_TIMES], "t string")
    got = df.select("t", F.unix_micros(parse_entry_timestamp(F.col("t"))).alias("us")).collect()
    for r in got:
        want = ENTRY_TIMES[r["t"]]
        have = None if r["us"] is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["us"])
        assert have == want, r["t"]


ARGUMENT_TIMES = ["2026-07-05", "2026-07-05T19:57:12Z", "2026-07-14T17:49:43+02:00", "2026-07-08T18:45:45",
                  "2026-07-22T04:12:12.5Z", "yesterday", "0", "", "2026-13-01", "2026-07-05T19:57"]


def test_argument_times_agree_with_python(spark):
    configure(spark)
    df = spark.createDataFrame([(k,) for k in ARGUMENT_TIMES], "t string")
    got = {r["t"]: r["us"] for r in df.select("t", F.unix_micros(parse_argument_time(F.col("t"))).alias("us")).collect()}
    for text in ARGUMENT_TIMES:
        try:
            want = parse_time_argument(text)
        except ValueError:
            want = None
        have = None if got[text] is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=got[text])
        assert have == want, text


def test_buckets_floor_before_1970(spark):
    configure(spark)
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 30),)], "ts timestamp")
    row = df.select(F.unix_micros(bucket_start(F.col("ts"), "5m")).alias("b")).first()
    assert row["b"] == -300_000_000


def test_search_ignores_case_letter_by_letter(spark):
    rows = [("\N{GREEK CAPITAL LETTER OMICRON}\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER OMICRON}\N{GREEK SMALL LETTER SIGMA}"), ("a\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}b", "a_b")]
    found = spark.createDataFrame(rows, "message string, q string").where(message_matches(F.col("message"), F.col("q")))
    assert found.count() == 2


def test_request_numbers_out_of_range_are_refused(spark):
    ids = lambda *numbers: [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "n bigint").select(log_id(F.col("n"), F.lit(1))).collect()]
    assert ids(0, (1 << 43) - 1) == [1, ((1 << 43) - 1 << 20) + 1]
    with pytest.raises(Exception, match="out of range for log ids"):
        ids(1 << 44)


def test_attributes_without_a_value_have_no_text(spark):
    df = spark.createDataFrame([('{"a": null, "b": 1.50}',)], "attributes string")
    assert df.select(attribute_text(parse_attributes(F.col("attributes")))).first()[0] == {"a": None, "b": "1.5"}
