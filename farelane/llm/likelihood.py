"""Document scoring by masked pseudo-likelihood: the probability of each word given its surrounding context."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import log_bucket
from farelane.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    to_list_array,
    is_run_start,
    owners,
    sum_segments,
    mix64,
)
from farelane.llm.frames import freeing_shuffles, salt_skewed_ids, store
from farelane.llm.tasks import (
    BATCH_BYTES,
    PARTIAL_SUMS_SCHEMA,
    reduce_partial_sums,
    map_batches,
    map_groups,
    map_texts,
    encode_partial_sums,
    iter_chunks,
    sanitized_text,
)
from farelane.llm.window_network import WindowNetwork
from farelane.llm.words import Words
from farelane.operators.skew import (
    ROWS_PER_SALT,
    repartition_by_group_index,
    salted_left_join,
)

# Out-of-vocabulary words are hashed into this many classes by their last two bytes. The network predicts the
# class, and each word gets a share of the class probability proportional to its count.
NUM_SUFFIX_CLASSES = 1024

# Logarithms are summed in fixed point at this resolution, so the result is independent of row order.
_LOG_UNIT = 2.0**-28

# Chunk size for scoring stored tokens, chosen to hold about as many words as a chunk of raw text.
_SCORING_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The model size bounds all collected and broadcast data.

    Training masks and predicts every word of every document once, unless ``mask_share`` is below 1.
    Documents are split across ``rounds``, and within a round across tasks of about ``task_examples`` masked
    words each. The per-task networks are then averaged.
    """

    vocabulary: int = 16384
    radius: int = 2
    embedding: int = 16
    hidden: int = 16
    mask_share: float = 1.0
    rounds: int = 4
    task_examples: int = 400_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps lowercase words to tokens: one per suffix class for rare words, followed by one per frequent word.

    ``counts`` holds each token's frequency and ``variety`` the number of distinct words it represents. Both
    include one unseen word per suffix class to avoid zero probabilities.
    """

    frequent: np.ndarray
    counts: np.ndarray
    variety: np.ndarray

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.frequent)

    def examples(self, texts: pa.Array, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one network example per word, and the per-text offsets into the examples."""
        tokens, offsets, _ = self.encode(texts)
        return _build_examples(tokens, offsets, radius, len(self.counts)), offsets

    def tokens(self, words: Words) -> np.ndarray:
        """Return the token for each word. The words must already be lowercase."""
        return self._encode_words(words)[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the flattened tokens, the per-text offsets into them, and each text's rare-word hashes."""
        return self._encode_words(Words(pc.ascii_lower(texts)))

    def _encode_words(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        hashes = words.hashes.view(np.int64)
        tokens = (self._places.get_indexer(hashes) + NUM_SUFFIX_CLASSES).astype("<i4")
        rare_indices = np.flatnonzero(tokens < NUM_SUFFIX_CLASSES)
        tokens[rare_indices] = _compute_suffix_classes(
            words, words.starts[1:][rare_indices]
        )
        return (
            tokens,
            words.bounds,
            to_list_array(
                hashes[rare_indices], np.searchsorted(rare_indices, words.bounds)
            ),
        )


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary, the network over its tokens, and the count (``seen``) of each out-of-vocabulary ``word``.

    ``rare_words`` grows with the corpus and lives in a scratch table, so the model is only valid while that table
    exists. The same applies to ``encoded``, the tokens of the training ``corpus``.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame
    corpus: DataFrame | None = None
    encoded: DataFrame | None = None

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's word count, log-likelihood assuming rare-word counts of 1, and rare-word hashes.

        This step needs no table lookup. ``score_documents`` adjusts the result with the actual rare-word counts.
        """
        tokens, offsets, rare_hashes = self.vocabulary.encode(texts)
        return np.diff(offsets), self.score_tokens(tokens, offsets), rare_hashes

    def score_tokens(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the same log-likelihoods as ``score`` for already encoded texts."""
        log_probs = self.network.log_probabilities(
            _build_examples(tokens, offsets, self.network.radius, self.network.edge)
        )
        rare_indices = np.flatnonzero(tokens < NUM_SUFFIX_CLASSES)
        log_probs[rare_indices] -= np.log(self.vocabulary.counts)[tokens[rare_indices]]
        return sum_segments(log_probs, offsets)


def fit_masked_model(docs: DataFrame, config: TrainingConfig) -> MaskedModel:
    """Count the words in the corpus and train the network to predict each word from its context.

    Masking and task assignment are hash-based, so the model is independent of input partitioning unless ids are
    heavily skewed; those rows are salted in arrival order. A corpus with no words leaves the model untrained.
    """
    word_counts = _count_words(docs)
    vocabulary = _select_vocabulary(word_counts, config.vocabulary)
    network = WindowNetwork(
        vocabulary.counts, config.radius, config.embedding, config.hidden, config.seed
    )
    encoded_df = _encode(docs, vocabulary)
    train_df = salt_skewed_ids(
        encoded_df.where("n_tokens > 0").select("doc_id", "key", "tokens"), "key"
    ).drop("doc_id")
    num_tasks = (
        int(
            vocabulary.counts.sum()
            * config.mask_share
            / config.rounds
            / config.task_examples
        )
        + 1
    )
    train_df = train_df.withColumn("task", F.pmod(F.hash("key"), F.lit(num_tasks)))
    for round_no in range(config.rounds):
        round_df = train_df.where(F.pmod("key", F.lit(config.rounds)) == round_no)
        network.parameters = _train_round(
            repartition_by_group_index(round_df, "task"), network, config
        )
    return MaskedModel(
        vocabulary,
        network,
        _filter_rare_words(word_counts, vocabulary),
        docs,
        encoded_df,
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for every row, regardless of id.

    Each word is predicted from its left and right context, and identical texts get identical scores. Null texts and
    texts with no words get a log-likelihood of 0 and a null perplexity. Unseen words are given a count of 1.
    Rare-word hashes are shuffled to join with their counts; the texts are not. If ``docs`` is the same DataFrame
    object the model was fitted on, the stored tokens are reused instead of tokenizing again.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        MaskedModel(model.vocabulary, model.network, None)
    )

    def score_batches(batches):
        for chunk in iter_chunks(batches, _SCORING_CHUNK_BYTES, "tokens"):
            base_scores = broadcast_model.value.score_tokens(
                *_decode(chunk["tokens"], broadcast_model.value.network)
            )
            yield [*chunk.drop_columns("tokens").columns, base_scores]

    encoded_df = (
        model.encoded if docs is model.corpus else _encode(docs, model.vocabulary)
    )
    tokens_df = encoded_df.select("row", "doc_id", "n_tokens", "tokens")
    partial_scores = map_batches(
        tokens_df,
        score_batches,
        "row bigint, doc_id bigint, n_tokens bigint, base double",
    )
    partial_scores = store(partial_scores, "partial-scores")
    log_likelihood = (F.col("base") + F.zeroifnull("log_counts")).alias(
        "log_likelihood"
    )
    scored_df = partial_scores.join(
        _sum_rare_log_counts(encoded_df, model.rare_words), "row", "left"
    ).select("doc_id", "n_tokens", log_likelihood)
    return scored_df.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def build_vocabulary(docs: DataFrame, size: int) -> Vocabulary:
    """Build a vocabulary from the hashes of the ``size`` most frequent words, breaking ties by lowest hash."""
    return _select_vocabulary(_count_words(docs), size)


def _count_words(docs: DataFrame) -> DataFrame:
    """Materialize a table of each word's hash (``word``), suffix class (``ending``) and count (``seen``)."""

    def count_batches(batches):
        for chunk in iter_chunks(batches, BATCH_BYTES):
            hashes, suffix_classes, codes = _factorize_words(
                Words(pc.ascii_lower(chunk["text"]))
            )
            yield [hashes, suffix_classes, np.bincount(codes)]

    partial_counts = map_batches(
        docs.select(sanitized_text()),
        count_batches,
        "word bigint, ending int, seen bigint",
    )
    return store(
        partial_counts.groupBy("word", "ending").agg(F.sum("seen").alias("seen")),
        "word-counts",
    )


def _select_vocabulary(word_counts: DataFrame, size: int) -> Vocabulary:
    top_words = _collect_top_words(word_counts, size)
    counts, distinct_counts = np.ones((2, NUM_SUFFIX_CLASSES), np.int64)
    for suffix_class, occurrences, num_distinct in (
        word_counts.groupBy("ending").agg(F.sum("seen"), F.count("*")).collect()
    ):
        in_vocab_counts = top_words[top_words[:, 1] == suffix_class, 2]
        counts[suffix_class] += occurrences - in_vocab_counts.sum()
        distinct_counts[suffix_class] += num_distinct - len(in_vocab_counts)
    return Vocabulary(
        top_words[:, 0].copy(),
        np.append(counts, top_words[:, 2]),
        np.append(distinct_counts, [1] * len(top_words)),
    )


def _collect_top_words(word_counts: DataFrame, size: int) -> np.ndarray:
    """Collect the top ``size`` rows of the word counts as a matrix.

    A plain top-k would collect ``size`` rows from every partition, so a frequency histogram is used first
    to prune words that cannot be in the global top-k.
    """
    num_candidates = 0
    for bucket, count in sorted(
        word_counts.groupBy(log_bucket("seen")).count().collect(), reverse=True
    ):
        if (num_candidates := num_candidates + count) >= size:
            word_counts = word_counts.where(log_bucket("seen") >= bucket)
            break
    return np.array(
        word_counts.orderBy(F.desc("seen"), "word").take(size), np.int64
    ).reshape(-1, 3)


def _filter_rare_words(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the counts of the words ranked below the vocabulary cutoff."""
    if len(vocabulary.frequent):
        last_hash = int(vocabulary.frequent[-1])
        min_count = int(vocabulary.counts[-1])
        word_counts = word_counts.where(
            (F.col("seen") < min_count)
            | ((F.col("seen") == min_count) & (F.col("word") > last_hash))
        )
    return word_counts.select("word", "seen")


def _sum_rare_log_counts(encoded_df: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Sum the log counts of the ``rare`` words in each ``row``. Words with a count of 1 contribute nothing."""
    fixed_point_log = F.rint(F.log("seen") / _LOG_UNIT).cast("long")
    repeated_words = rare_words.where("seen > 1").withColumn("units", fixed_point_log)
    joined_df = salted_left_join(
        _group_rare_occurrences(encoded_df),
        repeated_words,
        "word",
        "seen",
        "rows",
        look_up=True,
    )
    joined_df = joined_df.where("units IS NOT NULL").select(
        F.explode("rows").alias("row"), "units"
    )
    return joined_df.groupBy("row").agg(
        (F.sum("units") * _LOG_UNIT).alias("log_counts")
    )


def _group_rare_occurrences(encoded_df: DataFrame) -> DataFrame:
    """List the ``rows`` where each rare ``word`` occurs, so it is shuffled and looked up once per batch.

    A word with many occurrences is split into several short lists that salting can distribute.
    """

    def group_by_word(batches):
        for batch in batches:
            data, offsets = flatten_strings(batch["rare"])
            hashes = data.view("<i8")
            row_ids = batch["row"].to_numpy().repeat(np.diff(offsets) // 8)
            order = hashes.argsort()
            is_group_start = is_run_start(hashes := hashes[order])
            is_group_start[::ROWS_PER_SALT] = True
            starts = np.flatnonzero(is_group_start)
            yield [
                hashes[starts],
                to_list_array(row_ids[order], np.append(starts, len(row_ids))),
            ]

    return map_batches(
        encoded_df.select("row", "rare"),
        group_by_word,
        "word bigint, rows array<bigint>",
    )


def _build_examples(
    tokens: np.ndarray,
    offsets: np.ndarray,
    radius: int,
    pad_token: int,
    indices=slice(None),
) -> np.ndarray:
    """Build a row per token at ``indices``: its context, with ``pad_token`` past text boundaries, then the token."""
    window_starts = np.arange(len(tokens)) + radius * owners(offsets)
    padded = np.full(len(tokens) + radius * len(offsets), pad_token, "<i4")
    padded[radius:][window_starts] = tokens
    window_starts = window_starts[indices]
    shifts = [*range(radius), *range(radius + 1, 2 * radius + 1), radius]
    return np.column_stack([padded[shift:].take(window_starts) for shift in shifts])


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and suffix class of each distinct word, and each input word's index into those arrays."""
    hashes, codes = words.distinct()
    ends = np.empty(len(hashes), np.intp)
    ends[codes] = words.starts[1:]
    return hashes.view(np.int64), _compute_suffix_classes(words, ends), codes


def _compute_suffix_classes(words: Words, ends: np.ndarray) -> np.ndarray:
    """Return the suffix class of the word ending at each offset in ``ends``, which include the trailing space."""
    return (
        mix64(words.spaced[ends - 3].astype(np.int64) << 8 | words.spaced[ends - 2])
        % NUM_SUFFIX_CLASSES
    ).astype(np.int32)


def _token_dtype(tokens: int) -> np.dtype:
    return np.min_scalar_type(tokens).newbyteorder("<")


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each document's ``tokens`` and ``rare`` word hashes as binary columns, with a pseudorandom ``key``.

    Storing examples would duplicate each token several times. Ids may be null or duplicated, so ``row`` is the row id.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    token_dtype = _token_dtype(len(vocabulary.counts))

    def encode_texts(texts):
        tokens, offsets, rare_hashes = broadcast_vocab.value.encode(texts)
        rare_hashes = _pack_as_binary(
            rare_hashes.values.to_numpy().astype("<i8"), rare_hashes.offsets.to_numpy()
        )
        return [
            np.diff(offsets),
            _pack_as_binary(tokens.astype(token_dtype), offsets),
            rare_hashes,
        ]

    encoded_df = map_texts(
        docs, encode_texts, "n_tokens bigint, tokens binary, rare binary"
    )
    key_columns = {
        "key": F.xxhash64("doc_id", "tokens"),
        "row": F.monotonically_increasing_id(),
    }
    return store(encoded_df.withColumns(key_columns), "tokens")


def _pack_as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark writes and reads much faster than an array."""
    return unflatten_strings(
        values.view(np.uint8), offsets.astype(np.int64) * values.itemsize
    )


def _decode(
    packed_tokens: pa.Array, network: WindowNetwork
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack tokens written by ``_encode`` into a flat array and per-row offsets."""
    data, byte_offsets = flatten_strings(packed_tokens)
    tokens = data.view(_token_dtype(network.edge))
    return tokens, byte_offsets // tokens.itemsize


def _train_round(
    encoded_df: DataFrame, network: WindowNetwork, config: TrainingConfig
) -> np.ndarray:
    """Train one network replica per task and average the parameters, weighted by example count."""
    broadcast_network = encoded_df.sparkSession.sparkContext.broadcast(network)

    def train_replica(group):
        tokens, offsets = _decode(
            group.sort_by("key")["tokens"], broadcast_network.value
        )
        order = np.random.default_rng(config.seed).permutation(len(tokens))
        masked_indices = order[: math.ceil(len(order) * config.mask_share)]
        examples = _build_examples(
            tokens, offsets, config.radius, broadcast_network.value.edge, masked_indices
        )
        parameters = broadcast_network.value.trained_on(examples, config.learning_rate)
        return encode_partial_sums(np.append(parameters, np.float32(1)), len(examples))

    # Free the shuffle files: the network replicas take more disk space than their training tokens.
    with freeing_shuffles(encoded_df.sparkSession):
        totals = reduce_partial_sums(
            map_groups(encoded_df, ["task"], train_replica, PARTIAL_SUMS_SCHEMA)
        )
    broadcast_network.destroy()
    return (
        (totals[:-1] / totals[-1]).astype(np.float32)
        if len(totals)
        else network.parameters
    )
