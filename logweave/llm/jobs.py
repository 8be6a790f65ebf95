"""Corpus jobs: each applies one operator to a whole table of a tables folder."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import decode_ids, encode_texts
from logweave.llm.decontamination import find_benchmark
from logweave.llm.exact_copies import mark_copies
from logweave.llm.filter_audit import audit_filters
from logweave.llm.language_id import identify_languages, learn_languages
from logweave.llm.line_quality import learn_quality, score_quality
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.repeated_passages import remove_repeated
from logweave.llm.repetition import MEASURES, measure_repetition
from logweave.llm.runtime import read_table
from logweave.llm.token_counts import count_tokens
from logweave.llm.toxicity import learn_toxicity, score_toxicity
from logweave.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from logweave.session import scratch_dir

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
GOOD_QUALITY = 0.3  # score from which a document counts as good
MOST_REPEATED = 0.3  # share of a document's words that may lie in repeated passages
LONGEST_REPEAT = 100  # words of the longest passage that a document may hold twice
NEAR_WORDS = 1  # places that a word of a nearly repeated benchmark passage may be off
PAGE_RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def fold(column: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer file's JSON; its folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents encoded to token ids and decoded again, as digests of both."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    vocabulary = tokenizer_text()
    encoded = encode_texts(docs, vocabulary).select("doc_id", "token_ids")
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document and whether it exceeds the model's context."""
    docs = read_table(spark, tables, "documents")
    counts = count_tokens(docs, tokenizer_text(), scratch_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_repetition(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures of every document and whether quality rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    measured = measure_repetition(docs, least_words=8)
    repeated, words = F.col("n_repeat_words"), F.col("n_words")
    failed = (words < 20) | (100 * repeated > 30 * words)
    return measured.select(
        "doc_id", *MEASURES[:-1], failed.alias("base_failed"),
        (~failed & (repeated <= MOST_REPEATED * words) & (F.col("longest_repeat") <= LONGEST_REPEAT)).alias("kept"),
        "longest_repeat", "repeats",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))
    trees = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), trees).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from labels of four fifths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity categories of every document and whether it is toxic."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    chain = learn_toxicity(docs, read_table(spark, tables, "labels"))
    return score_toxicity(docs, chain).drop("text").withColumn("toxic", F.col("toxic_score") >= 0.5)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page's address is allowed or blocked."""
    return judge_urls(read_table(spark, tables, "pages"), PAGE_RULES)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark, and the
    items that it nearly repeats: with a word put in, left out or swapped."""
    docs, benchmark = (read_table(spark, tables, name) for name in ("documents", "benchmark"))
    found = find_benchmark(docs, benchmark, scratch_dir(spark, "word-index"), slack=NEAR_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents, by four-word shingles at 0.85."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), width=4, similarity=Fraction(85, 100))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated(docs, length=100).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda sofar, span: sofar + span[1] - span[0]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return mark_copies(read_table(spark, tables, "documents"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY content)
"""


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove in every order, per language."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    return audit_filters(docs, labels, scratch_dir(spark, "repeated-texts"))


FILTER_INTERACTIONS_SQL = r"""
WITH letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS filter),
orders AS (
    SELECT [a.filter, b.filter, c.filter, d.filter, e.filter] AS filters
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.filter, b.filter, c.filter, d.filter, e.filter])) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda word: word <> '') AS words
    FROM documents
),
failures AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, list_filter([
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
    ], lambda one: one IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
removals AS (
    SELECT *, coalesce(list_min(list_transform(failed, lambda one: list_position(filters, one))), 6) AS removed_in
    FROM failures, orders
),
steps AS (
    SELECT part, array_to_string(filters, '') AS filter_order, step::INT AS step, filters[step] AS filter,
           count(*) FILTER (removed_in > step) AS kept,
           count(*) FILTER (removed_in = step) AS removed,
           count(*) FILTER (removed_in < step AND list_contains(failed, filters[step])) AS redundant,
           count(*) FILTER (failed = [filters[step]]) AS unique_fails,
           count(*) FILTER (removed_in = step AND good) AS good_lost,
           count(*) FILTER (removed_in = step AND toxic) AS toxic_lost
    FROM removals, range(1, 6) AS steps(step)
    GROUP BY ALL
)
SELECT * EXCLUDE (filter), sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley FROM steps
"""
