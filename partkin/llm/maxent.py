"""A hashed maximum-entropy language model with a class-factored softmax.

Every word in the vocabulary is a leaf of a single tree. The root predicts a class and the class
predicts a *symbol*: either one of the most frequent tokens or a bucket of tokens grouped by their
last two bytes. Each bucket has a Huffman tree whose leaves are its tokens and one unknown word:

    P(token | history) = P(class | history) P(symbol | class, history) P(token | symbol, history).

Each decision on the path is a softmax over n-gram and skip-gram features of the preceding tokens
(not their classes). The feature weights are hashed into a table that grows with the vocabulary
(Mikolov et al., 2011). With all weights at zero, this is an add-one smoothed unigram model.

Training uses iterative parameter mixing (McDonald et al., 2010): in each step, every task runs
stochastic gradient descent on its own documents starting from the current weights, and Spark
averages the updates. Every training token is used once. The weights depend slightly on how the
input is partitioned; the counts do not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.arrays import (
    HashIndex,
    page_aligned_copy,
    sizes_to_offsets,
    hash_longs,
    hash_spans,
    sizes_to_run_ids,
)
from partkin.llm.count_join import Occurrences, sum_weights
from partkin.llm.documents import doc_id, text_bytes
from partkin.llm.steps import save, save_with_metrics
from partkin.llm.tasks import ColumnBatch, map_partitions, slice_batches
from partkin.llm.words import WHITESPACE_LOWERCASE_TABLE, END, START, find_word_spans
from partkin.sources.scratch import drop_materialized

# Token lags used by each feature: the bigram, the trigram and two skip bigrams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
_COUNT_BATCH_TOKENS = 1 << 22
_WARM_UP_USES = 200
_MAX_LOGIT = 40.0
_PARTITIONS_PER_REPLICA = 2
_UPDATE_BLOCKS = 256
_MIN_HASH_BITS = 16
_WEIGHTS_PER_WORD = 4
# The odd number nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Chunk size small enough for the hashes to stay in the CPU cache between hash mixing steps.
_CACHED_HASHES = 1 << 13
# Only for indices known to be in bounds. In its default mode, np.take buffers its output,
# which costs an extra copy.
_UNBUFFERED_TAKE_MODE = "clip"


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy language model over 64-bit token hashes.

    A text is tokenized into its words, with A-Z lowercased, followed by one end marker.
    """

    softmax: FactoredSoftmax
    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classes: int = 32,
        hash_bits: int | None = None,
        mixing_steps: int = 2,
        learning_rate: float = 1.0,
    ) -> MaxEnt:
        """Fit the model on all rows, including duplicates. Each class has ``classes`` symbols.

        The tree (about 20 bytes per word) and ``2**hash_bits * classes`` weights are broadcast.
        By default, ``hash_bits`` is derived from the number of distinct tokens.
        """
        if classes < 2 or (hash_bits is not None and hash_bits < 8) or mixing_steps < 1:
            raise ValueError("need classes >= 2, hash_bits >= 8 and mixing_steps >= 1")
        texts = documents.select(doc_id(), text_bytes())
        count_fn = partial(_count_tokens, buckets=classes**2 // 2)
        counts, metrics = save_with_metrics(
            map_partitions(
                texts.select("text"), count_fn, "key long, bucket int, n long"
            )
            .repartition("key")
            .groupBy("key")
            .agg(F.min("bucket").alias("bucket"), F.sum("n").alias("frequency")),
            tokens=F.sum("frequency"),
            kinds=F.count("*"),
        )
        if hash_bits is None:
            target_rows = metrics["kinds"] * _WEIGHTS_PER_WORD // classes
            hash_bits = max(target_rows.bit_length(), _MIN_HASH_BITS)
        softmax = _init_softmax(counts, classes, hash_bits)
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_replicas = max(
            parallelism, texts.rdd.getNumPartitions() // _PARTITIONS_PER_REPLICA
        )
        for step in range(mixing_steps):
            shard = texts.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(mixing_steps)) == step
            )
            _train_and_average(
                shard.select("text").coalesce(num_replicas), softmax, learning_rate
            )
        return cls(softmax, counts, metrics["tokens"], metrics["kinds"])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each id.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score``
        is the same under the add-one unigram model. ``n_known`` counts the tokens seen in training.

        A null or empty text is scored as just the end marker. Rows with the same id, including a
        null id, are aggregated as one document. Empty input gives an empty result. A model fitted
        on empty input has no vocabulary and assigns every symbol the same probability.
        """
        softmax_bc = documents.sparkSession.sparkContext.broadcast(self.softmax)
        log_count = F.log10(F.col("frequency") + 1).alias("log_counts")
        lookup = self.counts.select(
            "key", "frequency", log_count, F.lit(1.0).alias("known")
        )
        score_fn = partial(_score_tokens, softmax=softmax_bc)
        sums = sum_weights(documents, lookup, score_fn, ["tokens", "log_shares"])
        log_normalizer = math.log10(self.tokens + self.distinct_tokens + 1)
        return sums.select(
            "doc_id",
            F.col("tokens").cast("long").alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            (F.col("log_counts") - F.col("tokens") * log_normalizer).alias(
                "base_score"
            ),
            F.col("log_shares").alias("score"),
        )


@dataclass(frozen=True)
class PathDecisions:
    """The softmax decisions on the root-to-leaf paths of some tokens, indexed by the last axis."""

    features: np.ndarray
    """Row index into the weight table, for each feature template."""
    priors: np.ndarray
    """Row index into the prior logits, which is the id of the node making the decision."""
    outcomes: np.ndarray
    positions: np.ndarray
    """Position of the token that the decision belongs to."""


@dataclass(frozen=True)
class FactoredSoftmax:
    """A hierarchical softmax for P(token | history).

    A *branch* id is ``node * classes + child_index``. The classes are the first nodes, so a symbol
    id is also a branch id. The root is the node immediately after the classes.
    """

    vocabulary: np.ndarray
    """The distinct training tokens, in ascending order."""
    leaves: np.ndarray
    """The leaf branch of each vocabulary token, followed by that of each bucket's unknown word."""
    parents: np.ndarray
    """The incoming branch of each node; -1 for the root."""
    priors: np.ndarray
    """The log prior probabilities of each node's branches, from the add-one counts."""
    masses: np.ndarray
    """The add-one count of each symbol."""
    weights: np.ndarray

    @property
    def classes(self) -> int:
        return self.weights.shape[1]

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        vars(self).update(
            state,
            priors=page_aligned_copy(state["priors"]),
            weights=page_aligned_copy(state["weights"]),
        )

    @cached_property
    def _salts(self) -> np.ndarray:
        return hash_longs(np.arange(len(self.parents))).view(np.uint64)

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.vocabulary)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens of ``texts``, their leaf branches, and the token count of each text."""
        tokens, buckets, sizes = _tokens(texts, self.classes**2 // 2)
        indices = self._index.places(tokens)
        unknown = np.flatnonzero(indices < 0)
        indices[unknown] = len(self.vocabulary) + buckets[unknown].astype(np.intp)
        return tokens, self.leaves.take(indices), sizes

    def _paths(self, branches: np.ndarray) -> np.ndarray:
        """Return a (position, branch) row for each edge from ``branches`` up to the root."""
        dtype, levels = self.parents.dtype, []
        positions = np.arange(len(branches), dtype=dtype)
        while len(positions):
            levels.append(np.stack([positions, branches], axis=1, dtype=dtype))
            branches = self.parents.take(branches // self.classes)
            below_root = np.flatnonzero(branches >= 0)
            positions = positions.take(below_root)
            branches = branches.take(below_root)
        return np.concatenate(levels)

    def choices(
        self,
        tokens: np.ndarray,
        branches: np.ndarray,
        sizes: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> PathDecisions:
        """Return the decisions on the paths to ``branches``, shuffled if ``rng`` is given."""
        paths = self._paths(branches)
        history_hashes = _hash_histories(tokens, sizes)
        if rng:
            rng.shuffle(paths.reshape(-1).view(f"V{2 * paths.itemsize}"))
        nodes, outcomes = np.empty((2, len(paths)), np.intp)
        features = np.empty((len(FEATURE_TEMPLATES), len(paths)), np.uint64)
        shift = 65 - len(self.weights).bit_length()
        for chunk in _chunk_slices(len(paths), _CACHED_HASHES):
            positions, branches = paths[chunk].T.astype(np.intp, order="C")
            np.floor_divide(branches, self.classes, out=nodes[chunk])
            np.subtract(branches, nodes[chunk] * self.classes, out=outcomes[chunk])
            salted = features[:, chunk]
            np.bitwise_xor(
                history_hashes.take(positions, 0).T,
                self._salts.take(nodes[chunk]),
                out=salted,
            )
            for hashes in salted:
                hashes *= _HASH_MULTIPLIER
                hashes >>= shift
        return PathDecisions(features.view(np.int64), nodes, outcomes, paths[:, 0])

    def _odds(self, decisions: PathDecisions) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and unnormalized probabilities, using the latest weights.

        The output buffer is reused, so each batch overwrites the previous batch's probabilities.
        """
        buffers = page_aligned_copy(
            np.zeros((2, _BATCH_TOKENS, self.classes), np.float32)
        )
        for batch in _chunk_slices(len(decisions.outcomes), _BATCH_TOKENS):
            nodes = decisions.priors[batch]
            logits = buffers[0, : len(nodes)]
            scratch = buffers[1, : len(nodes)]
            self.weights.take(
                decisions.features[0, batch], 0, logits, _UNBUFFERED_TAKE_MODE
            )
            for i in range(1, len(FEATURE_TEMPLATES)):
                logits += self.weights.take(
                    decisions.features[i, batch], 0, scratch, _UNBUFFERED_TAKE_MODE
                )
            if (
                max(logits.item(logits.argmax()), -logits.item(logits.argmin()))
                > _MAX_LOGIT
            ):
                np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
            logits += self.priors.take(nodes, 0, scratch, _UNBUFFERED_TAKE_MODE)
            yield batch, np.exp(logits, out=logits)

    def log10_probabilities(
        self, tokens: np.ndarray, branches: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each position's branch given the preceding tokens."""
        decisions = self.choices(tokens, branches, sizes)
        ones = np.ones(self.classes, np.float32)
        row_offsets = np.arange(_BATCH_TOKENS) * self.classes
        observed, totals = np.empty((2, len(decisions.outcomes)), np.float32)
        for batch, exp_logits in self._odds(decisions):
            np.einsum("ij,j->i", exp_logits, ones, out=totals[batch])
            observed[batch] = exp_logits.take(
                row_offsets[: len(exp_logits)] + decisions.outcomes[batch]
            )
        return np.bincount(
            decisions.positions, np.log10(observed / totals, dtype=float)
        )

    def descend(
        self,
        decisions: PathDecisions,
        learning_rates: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Update the weights in place by SGD, with a separate learning rate for each row.

        The gradient is the observed outcome minus the expected one. The expectation is estimated
        from one sample of the model, which is unbiased and updates only two weights per feature.
        """
        flat_weights = self.weights.reshape(-1)
        cumsum_matrix = page_aligned_copy(np.tri(self.classes, dtype=np.float32).T)
        step_sizes = learning_rates.take(decisions.features)
        uniform_samples = rng.random((len(decisions.outcomes), 1), np.float32)
        for batch, exp_logits in self._odds(decisions):
            cumulative = exp_logits @ cumsum_matrix
            sampled = (cumulative < uniform_samples[batch] * cumulative[:, -1:]).argmin(
                axis=1
            )
            offsets = decisions.features[:, batch] * self.classes
            batch_steps = step_sizes[:, batch].ravel()
            np.add.at(
                flat_weights, (offsets + decisions.outcomes[batch]).ravel(), batch_steps
            )
            offsets += sampled
            np.subtract.at(flat_weights, offsets.ravel(), batch_steps)


def _chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _hash_histories(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the preceding tokens selected by each feature template, at every position."""
    history = {0: tokens}
    text_starts = sizes_to_offsets(sizes)[:-1]
    for lag in range(max(map(max, FEATURE_TEMPLATES))):
        history[lag + 1] = np.roll(history[lag], 1)
        history[lag + 1][text_starts] = START
    hashes = np.empty((len(tokens), len(FEATURE_TEMPLATES)), np.int64)
    for chunk in _chunk_slices(len(tokens), _CACHED_HASHES):
        for i, template in enumerate(FEATURE_TEMPLATES):
            running_hash = i
            for lag in template:
                running_hash = hash_longs(history[lag][chunk], running_hash)
            hashes[chunk, i] = running_hash
    return hashes.view(np.uint64)


@cache
def _build_suffix_buckets(buckets: int) -> np.ndarray:
    return (hash_longs(np.arange(1 << 16)) % buckets).astype(np.int32)


def _tokens(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens of ``texts``, their suffix buckets, and the token count of each text."""
    buffer, starts, ends, text_bounds = find_word_spans(
        texts, WHITESPACE_LOWERCASE_TABLE
    )
    data = np.frombuffer(buffer, np.uint8)
    bounds = np.searchsorted(starts, text_bounds)
    suffixes = np.insert(
        data[ends - 2].astype(np.uint16) << 8 | data[ends - 1], bounds[1:], 0
    )
    tokens = np.insert(hash_spans(buffer, starts, ends - starts), bounds[1:], END)
    return tokens, _build_suffix_buckets(buckets).take(suffixes), np.diff(bounds) + 1


def _count_tokens(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[ColumnBatch]:
    """Yield partial counts per distinct token, flushing about every ``_COUNT_BATCH_TOKENS``."""
    buffered = []
    for batch in slice_batches(batches):
        buffered.append(_tokens(batch["text"], buckets)[:2])
        if sum(len(tokens) for tokens, _ in buffered) >= _COUNT_BATCH_TOKENS:
            yield _aggregate_token_counts(buffered)
            buffered = []
    if buffered:
        yield _aggregate_token_counts(buffered)


def _aggregate_token_counts(chunks: list[tuple[np.ndarray, np.ndarray]]) -> ColumnBatch:
    keys, counts = np.unique(
        np.concatenate([tokens for tokens, _ in chunks]), return_counts=True
    )
    index = HashIndex(keys)
    key_buckets = np.empty(len(keys), np.int32)
    for tokens, token_buckets in chunks:
        key_buckets[index.places(tokens)] = token_buckets
    return {"key": keys, "bucket": key_buckets, "n": counts}


def _build_vocabulary(
    counts: DataFrame, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted words, their add-one counts and their buckets.

    The last two arrays end with one extra entry for each bucket's unknown word.
    """
    vocab_size, start = counts.count(), 0
    words = np.empty(vocab_size, np.int64)
    leaf_counts = np.ones(vocab_size + buckets)
    groups = np.arange(-vocab_size, buckets, dtype=np.int32)
    packed = map_partitions(counts, _pack_counts, "counts binary")
    for row in packed.toLocalIterator(prefetchPartitions=True):
        keys, frequencies, key_buckets = np.frombuffer(row.counts, np.int64).reshape(
            3, -1
        )
        chunk = slice(start, start + len(keys))
        words[chunk], leaf_counts[chunk], groups[chunk] = (
            keys,
            frequencies + 1,
            key_buckets,
        )
        start = chunk.stop
    order = np.argsort(words)
    for column in (words, leaf_counts, groups):
        column[:vocab_size] = column[order]
    return words, leaf_counts, groups


def _pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("key", "frequency", "bucket")]
        yield {"counts": [np.array(columns, np.int64).tobytes()]}


def _init_softmax(counts: DataFrame, classes: int, hash_bits: int) -> FactoredSoftmax:
    buckets = classes**2 // 2
    # The leaves are the vocabulary words, followed by each bucket's unknown word.
    words, leaf_counts, groups = _build_vocabulary(counts, buckets)
    most_frequent = np.argsort(-leaf_counts[: len(words)], kind="stable")[
        : classes**2 - buckets
    ].copy()
    groups[most_frequent] = buckets + np.arange(len(most_frequent))
    group_counts = np.maximum(np.bincount(groups, leaf_counts, classes**2), 1)
    ranked_groups = np.argsort(-group_counts, kind="stable")

    counts_by_class = group_counts[ranked_groups].reshape(classes, classes)
    priors = [
        _log_probabilities(np.vstack([counts_by_class, counts_by_class.sum(axis=1)]))
    ]
    parents = [np.append(classes**2 + np.arange(classes), -1)]
    order = np.argsort(groups, kind="stable")
    bounds = sizes_to_offsets(np.bincount(groups, minlength=classes**2))
    leaves = np.empty(len(leaf_counts), np.int64)
    num_nodes = classes + 1
    for symbol, group in enumerate(ranked_groups):
        members = order[bounds[group] : bounds[group + 1]]
        branches, child_counts = _build_huffman_tree(leaf_counts[members], classes)
        branches = np.where(branches < 0, symbol, branches + num_nodes * classes)
        leaves[members] = branches[: len(members)]
        parents.append(branches[len(members) :].copy())
        priors.append(_log_probabilities(child_counts))
        num_nodes += len(child_counts)
    dtype = np.int32 if num_nodes * classes < 1 << 31 else np.int64
    return FactoredSoftmax(
        words,
        leaves.astype(dtype),
        np.concatenate(parents, dtype=dtype),
        np.vstack(priors),
        group_counts[ranked_groups],
        np.zeros((1 << hash_bits, classes), np.float32),
    )


def _build_huffman_tree(
    counts: np.ndarray, arity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an n-ary Huffman tree from leaf counts.

    Return the incoming branch of each leaf and then each internal node (-1 for the root), and the
    counts of each internal node's children.
    """
    num_leaves = len(counts)
    num_padding = (1 - len(counts)) % (arity - 1)
    child_counts = np.empty(((num_leaves + num_padding - 1) // (arity - 1), arity))
    # Zero-count padding leaves fill the first node; they all write to one extra slot at the end.
    branches = np.full(num_leaves + len(child_counts) + 1, -1)
    pending = np.append(np.full(num_padding, -1), np.arange(num_leaves))
    counts = np.append(np.zeros(num_padding), counts)
    next_node = 0
    while len(pending) > 1:
        order = np.argsort(counts, kind="stable")
        pending, counts = pending[order], counts[order]
        # Subtrees whose count is at most the next new node's are merged before that node is,
        # so they can be merged in one batch.
        num_new = np.searchsorted(counts, counts[:arity].sum(), "right") // arity
        new_nodes = np.arange(next_node, next_node + num_new)
        num_merged = num_new * arity
        branches[pending[:num_merged]] = next_node * arity + np.arange(num_merged)
        child_counts[new_nodes] = counts[:num_merged].reshape(num_new, arity)
        pending = np.append(pending[num_merged:], num_leaves + new_nodes)
        counts = np.append(counts[num_merged:], child_counts[new_nodes].sum(axis=1))
        next_node += num_new
    return branches[:-1], child_counts


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _train_and_average(
    texts: DataFrame, softmax: FactoredSoftmax, learning_rate: float
) -> None:
    """Train one replica per partition and apply the averaged updates to ``softmax`` in place.

    For each row of the weight table, the average is weighted by how often each replica used it.
    """
    softmax_bc = texts.sparkSession.sparkContext.broadcast(softmax)
    schema = "block int, update binary"
    train_fn = partial(_train_replica, softmax=softmax_bc, learning_rate=learning_rate)
    updates = map_partitions(texts, train_fn, schema).repartition("block")
    summed_updates = save(map_partitions(updates, _sum_updates, schema))
    blocks = softmax.weights.reshape(_UPDATE_BLOCKS, -1, softmax.classes)
    for block, update in summed_updates.toLocalIterator():
        totals = np.frombuffer(update, np.float32).reshape(-1, softmax.classes + 1)
        blocks[block] += totals[:, :-1] / np.maximum(totals[:, -1:], 1)
    softmax_bc.destroy()
    drop_materialized(summed_updates)


def _train_replica(
    batches: Iterator[pa.RecordBatch], softmax: Broadcast, learning_rate: float
) -> Iterator[ColumnBatch]:
    initial = softmax.value
    replica = replace(initial, weights=page_aligned_copy(initial.weights))
    use_counts = np.zeros(len(initial.weights))
    rng = np.random.default_rng(0)
    for batch in slice_batches(batches):
        decisions = replica.choices(*replica.read(batch["text"]), rng)
        counts = np.bincount(decisions.features.ravel(), minlength=len(use_counts))
        use_counts += counts
        # Learning rates decay with use, and are capped so that a feature occurring throughout
        # a minibatch changes by at most 1.
        uses_per_minibatch = counts * min(_BATCH_TOKENS / len(decisions.outcomes), 1)
        rates = 1 / np.maximum(
            np.sqrt(use_counts + _WARM_UP_USES) / learning_rate, uses_per_minibatch
        )
        replica.descend(decisions, rates.astype(np.float32), rng)
    if use_counts.any():
        use_counts = use_counts.astype(np.float32)[:, None]
        for block, rows in enumerate(
            _chunk_slices(len(use_counts), len(use_counts) // _UPDATE_BLOCKS)
        ):
            weighted_delta = (
                replica.weights[rows] - initial.weights[rows]
            ) * use_counts[rows]
            update = np.hstack([weighted_delta, use_counts[rows]])
            yield {"block": [block], "update": [update.tobytes()]}


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    sums = {}
    for batch in batches:
        for block, update in zip(batch["block"].to_pylist(), batch["update"]):
            sums[block] = sums.get(block, 0) + np.frombuffer(
                update.as_buffer(), np.float32
            )
    yield {"block": list(sums), "update": [total.tobytes() for total in sums.values()]}


def _score_tokens(texts: pa.Array, softmax: Broadcast) -> Occurrences:
    model = softmax.value
    tokens, branches, sizes = model.read(texts)
    log_probs = model.log10_probabilities(tokens, branches, sizes)
    row_ids = sizes_to_run_ids(sizes)
    return Occurrences(
        row_ids,
        tokens,
        {"tokens": sizes, "log_shares": np.bincount(row_ids, log_probs)},
    )
