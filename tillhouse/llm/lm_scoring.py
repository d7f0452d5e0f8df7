"""Train a recurrent language model on a corpus and use it to score whole documents.

The model assigns a probability to every word. The network in ``gru`` predicts either a frequent word or a shared
rare-word token, whose probability is split among rare words using exact training counts. That table stays distributed.

Training runs for one epoch, split into a few rounds. In each round every task trains on its own partition, and the
weights are then averaged (McDonald, Hall and Mann, 2010). No text is shuffled, and a failed task is simply retried.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_array_chunks, lengths_to_offsets, run_starts
from tillhouse.llm.documents import unpack_row, pack_row
from tillhouse.llm.expressions import null_to_empty
from tillhouse.llm.gru import END, Network, Trainer
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize

END_TOKEN = ""
"""The end-of-text token as stored in the word counts. Words are never empty, so it cannot collide with one."""

MAX_BROADCAST_WORD_BYTES = 64
"""Longer words are always looked up with a join, which bounds the broadcast size in bytes as well as in words."""

_TEXT_BYTES_PER_BATCH = 16 << 20
_PARTIAL_SCORE_SCHEMA = "tokens long, rare long, known long, network double, logs double, rare_logs double, tail array<string>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network size and training hyperparameters.

    The network predicts ``shortlist`` words, grouped into at most ``classes`` classes. Backpropagation is truncated to
    ``window`` tokens. Counts for at most ``broadcast_words`` words are broadcast and the rest are joined, which affects
    performance but not the counts.
    """

    hidden: int = 16
    shortlist: int = 4096
    classes: int = 32
    window: int = 16
    rounds: int = 3
    rate: float = 0.02
    broadcast_words: int = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds the ``count`` of every training ``word``; ``head`` holds the most frequent."""

    settings: LanguageModelConfig
    network: Network
    weights: np.ndarray
    counts: DataFrame
    head: pa.Table
    token_count: int
    distinct_tokens: int

    @property
    def rare_id(self) -> int:
        """The token id shared by all words outside the shortlist. The other ids are row indices into ``head``."""
        return len(self.network.class_of) - 1

    @property
    def smoothed_total(self) -> int:
        """The total token count after add-one smoothing, including one extra entry for all unseen words."""
        return self.token_count + self.distinct_tokens + 1


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a language model on the full ``text`` of every row.

    ASCII letters are lowercased, words are split on ASCII whitespace, and one end token is appended to each text. Null
    text is treated as empty, and duplicate rows each count. With no input rows, the vocabulary contains only the end
    token. Words are compared as bytes, so they need not be valid UTF-8.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head, token_count, distinct_tokens = _get_most_frequent_words(counts, config)

    shortlist_counts = head["count"].to_numpy()[: config.shortlist] + 1
    smoothed_counts = np.append(
        shortlist_counts,
        token_count + distinct_tokens + 1 + (not token_count) - shortlist_counts.sum(),
    )
    network = Network(
        _frequency_classes(shortlist_counts, config.classes), config.hidden
    )
    weights = network.initial_weights(smoothed_counts)
    # Copy with take(): a slice would serialize the entire underlying word buffer to the tasks.
    shortlist = head["word"].take(np.arange(len(shortlist_counts))).combine_chunks()
    for round_index in range(config.rounds):
        round_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(config.rounds)) == round_index
        )
        trainer = partial(
            Trainer,
            network,
            weights,
            config.window,
            config.rate * (1 - round_index / config.rounds),
        )
        partition_weights = round_texts.mapInArrow(
            partial(_train_partition, trainer=trainer, shortlist=shortlist),
            "sums binary",
        )
        sums = partition_weights.rdd.map(
            lambda row: np.frombuffer(row.sums)
        ).treeAggregate(0.0, np.add, np.add, depth=3)
        weights = (
            (sums[:-1] / sums[-1]).astype(weights.dtype) if np.ndim(sums) else weights
        )
    return LanguageModel(
        config, network, weights, counts, head, token_count, distinct_tokens
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model atomically to a new folder. An unsaved model is lost when the Spark application ends."""
    spark = model.counts.sparkSession
    folder = Folder(spark, path)
    network_state = {
        "class_of": model.network.class_of.tolist(),
        "weights": model.weights.tolist(),
    }
    with Folder(spark, f"{folder.path}.{uuid4().hex}").becoming(folder) as staging:
        model.counts.write.parquet((staging / "counts").path)
        staging.add_record(
            "network.json", {"settings": asdict(model.settings), **network_state}
        )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model. It produces exactly the same scores as before it was saved."""
    folder = Folder(spark, path)
    record = folder.read_record("network.json")
    counts = spark.read.parquet((folder / "counts").path)
    config = LanguageModelConfig(**record["settings"])
    network = Network(np.array(record["class_of"], np.int16), config.hidden)
    weights = np.array(record["weights"], np.float32)
    return LanguageModel(
        config, network, weights, counts, *_get_most_frequent_words(counts, config)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return every row with its ``text`` replaced by language model scores.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. ``score`` is the
    model's log10 probability of the full text, without truncation: the hidden state carries across the whole text.
    ``base_score`` is the log10 probability under a unigram model with add-one smoothing. A null or empty text is scored
    as just the end token. Each row is scored independently, regardless of its other columns.
    """
    head = docs.sparkSession.sparkContext.broadcast(model.head)
    score_batch = partial(
        _read, network=model.network, weights=model.weights, head=head
    )

    @F.arrow_udf(_PARTIAL_SCORE_SCHEMA)
    def compute_partial_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(score_batch, iter_array_chunks(batches, _TEXT_BYTES_PER_BATCH))

    rows = docs.select(
        pack_row(emptied="text"),
        compute_partial_scores(null_to_empty("text")).alias("read"),
    )
    rows = materialize(
        rows.select("row", "read.*", F.monotonically_increasing_id().alias("number"))
    )

    tail = lookup_join(
        rows.select("number", F.explode("tail").alias("word")),
        model.counts,
        "word",
        "inner",
    )
    tail = tail.groupBy("number").agg(
        F.count("*").alias("tail_known"), F.expr("sum(log10(count + 1)) AS tail_logs")
    )
    rows = lookup_join(rows.drop("tail"), tail, "number").fillna(
        0, ["tail_known", "tail_logs"]
    )

    rare_total = max(
        1,
        model.smoothed_total
        - int((model.head["count"].to_numpy()[: model.rare_id] + 1).sum()),
    )
    rare_word_log_prob = (
        F.col("rare_logs") + F.col("tail_logs") - F.col("rare") * math.log10(rare_total)
    )
    return unpack_row(
        rows,
        n_tokens=F.col("tokens"),
        n_known=F.col("known") + F.col("tail_known"),
        base_score=F.col("logs")
        + F.col("tail_logs")
        - F.col("tokens") * math.log10(model.smoothed_total),
        score=F.col("network") + rare_word_log_prob,
    ).drop("text")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words and the end offset of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    # Splitting a blank text yields one empty string.
    is_word = pc.not_equal(tokens.values, END_TOKEN)
    end_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()[1:]
    ]
    return (
        tokens.values.filter(is_word) if is_word.false_count else tokens.values
    ), end_offsets


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_array_chunks(
        (batch["text"] for batch in batches), 2 * _TEXT_BYTES_PER_BATCH
    ):
        word_counts = pa.table(
            _words(texts)[0].value_counts().flatten(), ["word", "count"]
        )
        yield from word_counts.to_batches(max_chunksize=1 << 16)
        yield pa.record_batch([[END_TOKEN], [len(texts)]], schema=word_counts.schema)


def _get_most_frequent_words(
    counts: DataFrame, config: LanguageModelConfig
) -> tuple[pa.Table, int, int]:
    """Return the top word counts (end token first, then descending), the total token count and the vocabulary size."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = (
        counts.groupBy(bucket)
        .agg(F.min("count"), F.count("*"), F.sum("count"))
        .collect()
    )
    min_count = 1 << 62
    distinct_tokens = 0
    token_count = 0
    for _, bucket_min, bucket_size, bucket_total in sorted(histogram, reverse=True):
        distinct_tokens = distinct_tokens + bucket_size
        token_count = token_count + bucket_total
        min_count = (
            bucket_min if distinct_tokens <= config.broadcast_words else min_count
        )

    is_common = (F.col("count") >= min_count) & (
        F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    )
    head = counts.filter(is_common | (F.col("word") == END_TOKEN)).toArrow()
    is_end = pc.equal(head["word"], END_TOKEN)
    end_token_row = pa.table(
        [[END_TOKEN], [sum(head.filter(is_end)["count"].to_pylist())]],
        schema=head.schema,
    )
    word_rows = head.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return (
        pa.concat_tables([end_token_row, word_rows]).combine_chunks(),
        token_count,
        distinct_tokens,
    )


def _frequency_classes(counts: np.ndarray, max_classes: int) -> np.ndarray:
    """Bin words into classes of equal total sqrt(count), minimizing two-level softmax cost, plus a rare-word class."""
    sqrt_counts = np.sqrt(counts)
    buckets = (
        (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * (max_classes - 1)
    ).astype(np.int64)
    return (np.cumsum(run_starts(np.append(buckets, max_classes))) - 1).astype(np.int16)


def _train_partition(
    batches: Iterable[pa.RecordBatch], trainer: partial, shortlist: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and, unless it is empty, yield one row: ``[*weights, 1]`` scaled by its token count."""
    local_trainer, token_count = trainer(), 0
    for texts in iter_array_chunks(
        (batch["text"] for batch in batches), _TEXT_BYTES_PER_BATCH
    ):
        words, end_offsets = _words(texts)
        token_ids = np.insert(
            pc.index_in(words, shortlist).fill_null(len(shortlist)).to_numpy(),
            end_offsets,
            END,
        )
        local_trainer.learn(token_ids)
        token_count += len(token_ids)
    if token_count:
        yield pa.record_batch(
            [[(np.append(local_trainer.weights, 1.0) * token_count).tobytes()]],
            ["sums"],
        )


def _read(
    texts: pa.Array, network: Network, weights: np.ndarray, head: Broadcast
) -> pa.StructArray:
    """Compute partial scores per text. Words missing from ``head`` are listed in ``tail`` for a later count lookup."""
    head_table, (words, end_offsets), rare_id = (
        head.value,
        _words(texts),
        len(network.class_of) - 1,
    )
    row_indices = (
        pc.index_in(words, head_table["word"]).fill_null(len(head_table)).to_numpy()
    )
    tail_positions = np.flatnonzero(row_indices == len(head_table))
    tail = pa.ListArray.from_arrays(
        np.searchsorted(tail_positions, np.append(0, end_offsets)).astype(np.int32),
        words.take(tail_positions),
    )

    row_indices, lengths = (
        np.insert(row_indices, end_offsets, END),
        np.diff(end_offsets, prepend=0) + 1,
    )
    counts = np.append(head_table["count"].to_numpy(), 0)
    log_counts = np.log10(counts + 1)
    is_rare = np.arange(len(counts)) >= rare_id

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(
            values.take(row_indices), lengths_to_offsets(lengths)[:-1], dtype=dtype
        )

    fields = {
        "tokens": lengths,
        "rare": sum_per_text(is_rare, np.int64),
        "known": sum_per_text(counts > 0, np.int64),
        "network": network.log_likelihoods(
            weights, np.minimum(row_indices, rare_id), lengths
        )
        / math.log(10),
        "logs": sum_per_text(log_counts, np.float64),
        "rare_logs": sum_per_text(log_counts * is_rare, np.float64),
        "tail": tail,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
