"""From crawled documents to token ids: the stages of corpus preparation.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import encode_texts
from logweave.llm.decontamination import find_benchmark
from logweave.llm.jobs import tokenizer_text
from logweave.llm.language_id import has_letter, identify_languages, learn_languages
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.repeated_passages import remove_repeated
from logweave.llm.runtime import prepare, read_table
from logweave.session import scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
PLAIN_BITS = 8  # of a byte that nothing is known of
UNREADABLE, MARK = "\N{REPLACEMENT CHARACTER}", "\ufdd0"  # the mark is a code point that never stands for a character


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Those without any letter go, and those whose letters take as many bits to code in
    the best language as they have: the language explains nothing of them.  Without
    labels there is nothing to judge by, and every document with a letter stays.
    """
    prepare(spark)
    trees = learn_languages(docs)
    if not trees.languages:
        return docs.where(has_letter("text")).select(COLUMNS)
    return identify_languages(docs, trees).where(F.col("byte_bits") < PLAIN_BITS).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    prepare(spark)
    others = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def whole_characters(kept: Column) -> Column:
    """Bytes as text without the parts of characters that a cut has left.  Replacement
    characters that were there before stay: they are written differently meanwhile."""
    text = kept.cast("string")
    for old, new in ((MARK, MARK + "m"), (UNREADABLE, MARK + "u")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.replace(F.make_valid_utf8(text), F.lit(UNREADABLE), F.lit(""))
    for old, new in ((MARK + "u", UNREADABLE), (MARK + "m", MARK)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that stand in earlier ones too; those of which
    nothing is left go.  Characters that a cut splits go with the passage."""
    prepare(spark)
    cut = remove_repeated(docs).withColumn("text", F.when(F.size("removed") > 0, whole_characters(F.col("kept"))).otherwise(F.col("text")))
    return cut.where(F.length("text") > 0).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark.  Shorter items
    don't count, as a few words may stand in any text."""
    found = find_benchmark(docs, read_table(spark, tables, "benchmark"), scratch_dir(spark, "word-index"), short_items=False)
    return docs.join(found.where(F.col("n_hit") > 0).select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the documents that are left."""
    prepare(spark)
    return encode_texts(docs, tokenizer_text()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next."""
    docs, folder = read_table(spark, tables, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
