"""Queries that run each corpus operator with production settings on a full table in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.bpe import Tokenizer, encode_and_decode
from docketry.llm.columns import row_as_struct
from docketry.llm.language import identify_languages, train_language_model
from docketry.llm.main_text import extract_main_text
from docketry.llm.minhash import ShingleSimilarity
from docketry.llm.mixing import (
    Margin,
    Mixture,
    fit_mixture,
    lexical_topic,
    sample_mixture,
    with_copy_counts,
    word_count,
)
from docketry.llm.near_duplicates import find_near_duplicate_groups
from docketry.llm.sharding import ShardTable, assign_shards, repartition_by_shard
from docketry.llm.top_k import quantise_vector, top_k
from docketry.operators.lookup import estimated_bytes

SHARDS = 256
# The training mix samples this share of tokens and upweights rare sources, languages and topics.
MIX_TOKEN_SHARE = 0.6
MIX_MARGINS = (
    Margin("topic", exponent=0.7),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)

_MIN_TASK_BYTES = 1024 * 1024
_MAX_REPARTITION_TASKS = 128


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file for parallelism."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_partitions = estimated_bytes(df) // _MIN_TASK_BYTES
    if 1 < num_partitions <= _MAX_REPARTITION_TASKS and len(df.inputFiles()) == 1:
        return df.repartition(
            min(num_partitions, spark.sparkContext.defaultParallelism)
        )
    return df


def mixture_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's labels, token count, fitted probability and whether it is sampled."""
    labelled, mixture = _fit_training_mixture(
        read_corpus_table(spark, data_dir, "documents")
    )
    return with_copy_counts(labelled, mixture).selectExpr(
        "* EXCEPT (text, `row`, rate, copies)",
        "rate AS probability",
        "copies > 0 AS taken",
    )


def sample_training_mix(docs: DataFrame) -> DataFrame:
    """Return the unmodified rows that :func:`mixture_decisions` would mark as ``taken``."""
    return sample_mixture(*_fit_training_mixture(docs)).select("row.*")


def _fit_training_mixture(docs: DataFrame) -> tuple[DataFrame, Mixture]:
    labelled = docs.select(
        "doc_id",
        "text",
        "source",
        "lang",
        lexical_topic(F.col("text")).alias("topic"),
        word_count(F.col("text")).alias("n_tokens"),
        row_as_struct(docs).alias("row"),
    )
    return labelled, fit_mixture(labelled, MIX_MARGINS, MIX_TOKEN_SHARE)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), ShingleSimilarity(85)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shares AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shares.doc_id, other_id
    FROM shares JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and shard, then repartition by shard as a write would."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_by_shard(assign_shards(docs, ShardTable.of_equal_shards(SHARDS)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by quantised inner product for each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector(F.col("embedding")).alias("vector")
    )
    queries = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(queries, vectors, k=10, exclude_own_id=True)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs, Tokenizer.from_file()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with a 20% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
