"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. Weights are trained on a bounded, sharded
sample: in each epoch, every shard runs FTRL from the same starting state and Spark averages the
updates. Part of the sample is held out to calibrate the scores.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.char_grams import CharNgramHasher
from docketry.llm.columns import uniform_hash, named, sanitize_text, row_as_struct
from docketry.llm.ftrl import Ftrl, fit_temperature, softmax
from docketry.llm.workers import map_batches, iter_batch_rows, with_computed_columns
from docketry.scratch import stored

UNDETERMINED = "und"
# The model is broadcast, so features times languages must not exceed this limit.
MAX_WEIGHTS = 2**25

_LETTER_PATTERN = regex.compile(r"\p{L}")
_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = (1, 3, 10)
_SPARSE_SCHEMA = "slot long, amount long"
# State updates are summed as fixed-point integers so the result is independent of their order.
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class TrainingConfig:
    """Settings to train on up to ``sample_rows`` distinct texts, roughly balanced by language."""

    sample_rows: int = 12_000
    shards: int = 8
    epochs: int = 2
    grams: CharNgramHasher = CharNgramHasher()
    ftrl: Ftrl = Ftrl()
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier. ``weights`` has shape (features, languages) and is mostly zeros."""

    languages: tuple[str, ...]
    grams: CharNgramHasher
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        features, values = self.grams.vector(text, self.idf)
        return (values @ self.weights.take(features, axis=0)).astype(float)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled rows whose text contains at least one letter.

    Only the text and label columns are read, and the training sample is deduplicated. The model is
    independent of row order and partitioning. If no rows qualify, the model has no languages.
    """
    labelled_df = docs.select(
        sanitize_text(text_column).alias("text"),
        named(lang_column).cast("string").alias("lang"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN.pattern))
    num_features = config.grams.size
    lang_counts = dict(
        sorted(
            labelled_df.groupBy("lang").count().take(MAX_WEIGHTS // num_features + 1)
        )
    )
    if len(lang_counts) * num_features > MAX_WEIGHTS:
        raise ValueError(
            f"With more than {len(lang_counts) - 1} languages, hash to fewer bits"
        )
    frequencies = _compute_document_frequencies(labelled_df, config.grams)
    idf = np.where(
        frequencies, 1 + np.log((1 + sum(lang_counts.values())) / (1 + frequencies)), 0
    )
    state = np.zeros((num_features, 2, len(lang_counts)), np.float32)
    model = LanguageModel(
        tuple(lang_counts), config.grams, idf.astype(np.float32), state[:, 0]
    )
    if not lang_counts:
        return model
    sample_df = stored(_sample_training_data(labelled_df, lang_counts, config))
    for epoch in range(config.epochs):
        state = _train_epoch(
            sample_df.where("NOT calibrates"), model, state, config, epoch
        )
    model = replace(model, weights=config.ftrl.weights(state))
    return replace(
        model, temperature=_calibrate_temperature(sample_df.where("calibrates"), model)
    )


def _compute_document_frequencies(
    labelled_df: DataFrame, hasher: CharNgramHasher
) -> np.ndarray:
    """Count the documents containing each feature. Counts are pre-aggregated within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(hasher.size, np.int64)
        for (text,) in iter_batch_rows(batches):
            np.add.at(doc_counts, hasher.counts(text)[0], 1)
        yield _to_sparse_batch(doc_counts)

    return _sum_sparse_arrays(
        map_batches(labelled_df.select("text"), count_partition, _SPARSE_SCHEMA),
        hasher.size,
    )


def _sample_training_data(
    labelled_df: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Draw a deduplicated sample, stratified by language.

    Each row has ``text``, ``label``, a pseudorandom hash (``lot``), its ``shard`` and a calibration
    holdout flag (``calibrates``). The first text of each language in a shard is never held out, so
    every language is represented in training.
    """
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
    fraction = (
        config.sample_rows / len(lang_counts) / F.lit(list(lang_counts.values()))[label]
    )
    sampled_df = labelled_df.where(uniform_hash(config.seed, F.col("text")) < fraction)
    df = sampled_df.select("text", label.alias("label")).distinct()
    df = df.withColumn("lot", F.xxhash64("text", "label", F.lit(config.seed)))
    df = df.withColumn("shard", F.pmod("lot", F.lit(config.shards)))
    row_number = F.row_number().over(
        Window.partitionBy("shard", "label").orderBy("lot")
    )
    quota = max(config.sample_rows // len(lang_counts) // config.shards, 1)
    df = df.withColumn("number", row_number).where(F.col("number") <= quota)
    return df.withColumn("calibrates", F.col("number") % _CALIBRATION_INTERVAL == 0)


def _train_epoch(
    train_df: DataFrame,
    model: LanguageModel,
    state: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    broadcast_state = train_df.sparkSession.sparkContext.broadcast((model.idf, state))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            idf, initial_state = broadcast_state.value
            local_state = initial_state.copy()
            for _, row_seed, text, label in shard_rows:
                for example in (text, *_sample_excerpts(text, random.Random(row_seed))):
                    config.ftrl.learn(
                        local_state, *config.grams.vector(example, idf), label
                    )
            yield _to_sparse_batch(
                np.rint(
                    (local_state - initial_state).ravel() * _FIXED_POINT_SCALE
                ).astype(np.int64)
            )

    epoch_df = train_df.select(
        "shard", F.xxhash64("lot", F.lit(epoch)).alias("lot"), "text", "label"
    )
    epoch_df = epoch_df.repartitionById(config.shards, F.col("shard").cast("int"))
    updates_df = map_batches(
        epoch_df.sortWithinPartitions("shard", "lot"), train_partition, _SPARSE_SCHEMA
    )
    mean_update = (
        _sum_sparse_arrays(updates_df, state.size) / _FIXED_POINT_SCALE / config.shards
    )
    broadcast_state.unpersist()
    return state + mean_update.reshape(state.shape).astype(np.float32)


def _sample_excerpts(text: str, rng: random.Random) -> Iterator[str]:
    """Yield short random excerpts, since full documents alone generalize poorly to short texts."""
    words = text.split()
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = rng.randrange(len(words) - length + 1)
            yield " ".join(words[start : start + length])


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)
    scored_df = with_computed_columns(
        holdout_df,
        lambda text: (broadcast_model.value.logits(text),),
        [F.col("text")],
        "logits array<double>",
    )
    rows = sorted(scored_df.select("lot", "label", "logits").collect())
    broadcast_model.unpersist()
    logits = np.array([row.logits for row in rows]).reshape(
        len(rows), len(model.languages)
    )
    return fit_temperature(logits, np.array([row.label for row in rows]))


def _to_sparse_batch(dense: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(dense)
    return pa.record_batch({"slot": indices, "amount": dense[indices]})


def _sum_sparse_arrays(sparse_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task sparse arrays in Spark and collect the result as a dense array."""
    totals = sparse_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    dense = np.zeros(size, np.int64)
    dense[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    return dense


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated ``score``, predicted only from each row's full text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Ties go to the language that sorts first. Returns one row per input row, without a
    shuffle. Existing ``lang_pred`` and ``score`` columns are replaced; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda text: broadcast_model.value.predict(text),
        [sanitize_text(text_column)],
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    least_score: float = 0.5,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``least_score``.

    Null labels are filled with the predicted language. All columns are preserved regardless of
    their names. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text(text_column).rlike(_LETTER_PATTERN.pattern))
    row = row_as_struct(docs).alias("row")
    scored_df = identify_languages(
        docs.select(row, sanitize_text(text_column).alias("text")), model
    )
    filtered_df = scored_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)
    )
    label = F.coalesce(F.col("row")[lang_column], "lang_pred")
    return filtered_df.select(
        F.col("row").withField(lang_column, label).alias("row")
    ).select("row.*")
