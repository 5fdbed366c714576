"""A distributed trigram language model, trained on a full corpus and stored in shards.

For consecutive tokens u, v and w, counts c are smoothed with an absolute discount D (Ney, Essen and
Kneser, "On structuring probabilistic dependences in stochastic language modelling", 1994):

    P(w | u v) = (max(c(u v w) - D, 0) + backoff(u v) P(w | v)) / c(u v)
    P(w | v)   = (max(c(v w) - D, 0) + backoff(v) P(w)) / c(v)
    P(w)       = (c(w) + 1) / (N + V + 1)

A context's backoff mass is the total count discounted from its successors. A context that is
unseen, or whose successors were all discounted to zero, backs off entirely to the shorter context.

A text's log probability is its unigram log probability plus a weight for each of its unigrams,
bigrams and trigrams in the model. Each weight combines the n-gram's gain over the shorter context
with its backoff weight as a context. A token's three weights lie on a single trie path v, w, u.
The trie is sharded by v and, for frequent v, also by w. Counting and scoring both shuffle each path
to its shard, so a task only opens the shards assigned to it. A corpus has more distinct bigrams and
trigrams than tokens, so they are shuffled as packed binary payloads rather than individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binaries,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from driftwatch.llm.ngram_trie import Level, NgramTrie
from driftwatch.llm.parcels import PACKED_RECORDS_SCHEMA, pack_records, unpack_records
from driftwatch.llm.staging import WorkTables, save, stage
from driftwatch.llm.tasks import (
    Columns,
    arrow_schema,
    map_slices,
    record_batch,
    slice_by_size,
)
from driftwatch.llm.vocabulary import (
    Frequencies,
    encode_blocks,
    count_words,
    assign_word_ids,
    with_word_ids,
)
from driftwatch.sources.files import qualify_path
from driftwatch.sources.scratch import scratch_path, staging_scope

_TOKEN_BYTES_PER_STEP = 2 << 20
_PAYLOAD_BYTES_PER_STEP = 2 << 20
_TEXTS_PER_ADDRESS = 4096


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata that tasks need to locate shards and decode weights."""

    folder: str
    frequencies: Frequencies
    shard_tokens: int
    steps_per_decade: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return -(-self.frequencies.tokens // self.shard_tokens)

    def shard_file(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/trie/{shard:08d}.arrow"

    def shards_of(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each bigram's shard. A word v spans shards in proportion to its frequency."""
        starts, counts = self.frequencies.token_ranges(v)
        salt = (mix64(w.view(np.uint64)) >> 1).view(np.int64)
        return (starts + salt % counts) // self.shard_tokens

    def shard_ranges(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard of each word."""
        starts, counts = self.frequencies.token_ranges(v)
        return starts // self.shard_tokens, (starts + counts - 1) // self.shard_tokens

    def paths(self, tokens: pa.Array, values: np.ndarray) -> list[np.ndarray]:
        """Return columns v, w, u and the per-text value for each token that follows a known word.

        The first token of a text has the end token as its only context.
        """
        w, offsets = from_binaries(tokens, self.frequencies.id_type)
        v = np.roll(w, 1)
        unknown_id = self.frequencies.unknown_id
        u = np.where(v == self.frequencies.end_id, unknown_id, np.roll(v, 1))
        is_known = v != unknown_id
        return [
            col[is_known].astype(np.int64)
            for col in (v, w, u, values.repeat(np.diff(offsets)))
        ]

    def to_shards(self, paths: list[np.ndarray]) -> Columns:
        """Pack trie paths into one payload per shard."""
        return pack_records(self.shards_of(*paths[:2]), paths)


class LanguageModel:
    """A vocabulary table and a sharded trie, stored in a folder shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        """Load a model saved by `train_language_model`."""
        settings = spark.read.parquet(f"{folder}/settings").first()
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        self.layout: Broadcast[ModelLayout] = spark.sparkContext.broadcast(
            ModelLayout(
                qualify_path(spark, folder),
                Frequencies.of(self.vocabulary),
                **settings.asDict(),
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of each text, including its end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (unigram score, not quantised), ``score`` and ``perplexity``.

        Rows are scored independently, including duplicates and rows with a null id. A null or
        empty text is scored as just the end token. Other columns are ignored, and empty input
        returns no rows.
        """
        with WorkTables(docs.sparkSession) as work:
            return self._score(
                work.stage(self._with_ids(work.stage(encode_blocks(docs))))
            )

    def _with_ids(self, blocks: DataFrame) -> DataFrame:
        return with_word_ids(blocks, self.vocabulary, self.layout.value.frequencies)

    def _score(self, encoded_docs: DataFrame) -> DataFrame:
        layout = self.layout

        def build_lookups(tokens: pa.Array, row_ids: pa.Array) -> Iterator[Columns]:
            yield layout.value.to_shards(layout.value.paths(tokens, row_ids.to_numpy()))

        def look_up_weights(payloads: pa.Array, shards: pa.Array) -> Iterator[Columns]:
            for start, stop in pairwise(run_offsets(shards.to_numpy())):
                trie = NgramTrie.open(layout.value.shard_file(shards[start].as_py()))
                *paths, row_ids = unpack_records(payloads[start:stop])
                doc_starts = run_offsets(row_ids)[:-1]
                weights = np.add.reduceat(trie.path_weights(paths), doc_starts)
                buckets, slots = np.divmod(row_ids[doc_starts], _TEXTS_PER_ADDRESS)
                yield pack_records(
                    buckets, [slots, weights.clip(0), (-weights).clip(0)]
                )

        def sum_weights(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(_TEXTS_PER_ADDRESS, np.int64)
            for slots, positive_parts, negative_parts in _unpack_batches(batches):
                np.add.at(sums, slots, positive_parts - negative_parts)
            row_ids = key[0].as_py() * _TEXTS_PER_ADDRESS + np.flatnonzero(sums)
            yield pa.record_batch({"place": row_ids, "weight": sums[sums != 0]})

        def score_unigrams(
            tokens: pa.Array, doc_ids: pa.Array, row_ids: pa.Array
        ) -> Iterator[Columns]:
            frequencies = layout.value.frequencies
            word_ids, offsets = from_binaries(tokens, frequencies.id_type)
            counts = frequencies.count(word_ids)
            log_probs = np.log10(frequencies.probability(counts))
            yield {
                "place": row_ids,
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                "base_score": np.add.reduceat(log_probs, offsets[:-1]),
            }

        # Any task can open any shard, so Spark is free to split a skewed shard's payloads.
        lookups = map_slices(
            encoded_docs.select("tokens", "place"),
            build_lookups,
            PACKED_RECORDS_SCHEMA,
            _TOKEN_BYTES_PER_STEP,
        )
        lookups = lookups.hint("rebalance", "address").sortWithinPartitions("address")
        partial_weights = map_slices(
            lookups, look_up_weights, PACKED_RECORDS_SCHEMA, _PAYLOAD_BYTES_PER_STEP
        )
        weights = partial_weights.groupBy("address").applyInArrow(
            sum_weights, "place long, weight long"
        )
        base_scores = map_slices(
            encoded_docs.select("tokens", "doc_id", "place"),
            score_unigrams,
            "place long, doc_id long, n_tokens long, n_known long, base_score double",
        )
        score = (
            F.col("base_score") + F.zeroifnull("weight") / layout.value.steps_per_decade
        )
        return stage(
            base_scores.join(weights, "place", "left").select(
                "doc_id",
                "n_tokens",
                "n_known",
                F.lit(layout.value.frequencies.tokens)
                .cast("long")
                .alias("train_tokens"),
                "base_score",
                score.alias("score"),
                F.pow(F.lit(10), -score / F.col("n_tokens")).alias("perplexity"),
            )
        )


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    discount: float = 0.9,
    steps_per_decade: int = 64,
    shard_tokens: int = 1 << 20,
) -> tuple[LanguageModel, DataFrame]:
    """Train on all of ``docs`` and return the model and their scores (see `LanguageModel.score`).

    Args:
        folder: A new shared folder for the model, accessible to both PyArrow and Spark. Defaults
            to a subfolder of the session's checkpoint directory.
        discount: The amount subtracted from each count. Below 1, every n-gram is kept. At 1 or
            more, n-grams with a count <= discount are pruned, trading accuracy for a smaller model.
        steps_per_decade: The number of weight quantisation steps per factor of ten.
        shard_tokens: The number of training tokens per shard. Does not affect scores.

    Every row is counted, including duplicates. A null text is treated as empty. A model trained on
    no rows has an empty vocabulary and assigns probability one to every text.
    """
    if not (discount > 0 and steps_per_decade >= 1 and shard_tokens >= 1):
        raise ValueError("discount, steps_per_decade and shard_tokens must be positive")
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "language-model")
    settings = {"shard_tokens": shard_tokens, "steps_per_decade": steps_per_decade}
    one_row = spark.range(1, numPartitions=1)
    save(
        one_row.select(*(F.lit(v).alias(k) for k, v in settings.items())),
        f"{folder}/settings",
    )

    with WorkTables(spark) as work:
        blocks = work.stage(encode_blocks(docs))
        word_counts = work.stage(count_words(blocks))
        with staging_scope(spark):
            save(assign_word_ids(word_counts), f"{folder}/vocabulary")
        model = LanguageModel(spark, folder)
        encoded_docs = work.stage(model._with_ids(blocks))
        work.drop(blocks, word_counts)

        counts = work.stage(_count_ngrams(encoded_docs, model.layout, discount))
        backoff_mass = work.stage(_compute_backoff_mass(counts, model.layout, discount))
        save(
            _build_shards(counts, backoff_mass, model.layout, discount),
            f"{folder}/shards",
        )
        work.drop(counts, backoff_mass)
        return model, model._score(encoded_docs)


@dataclass(frozen=True)
class _ShardCounts:
    """A shard's distinct bigrams (``v``, ``w``) and the trie paths through them, both sorted.

    Each path has a bigram index ``pair``, the preceding word ``u`` and a ``count``.
    """

    v: np.ndarray
    w: np.ndarray
    pair: np.ndarray
    u: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray, span: int) -> _ShardCounts:
        """Aggregate one shard's paths. Assumes a narrow range of v and all ids below ``span``."""
        v, w, u, counts = paths
        bigram_keys, bigram_idx = np.unique(
            (v - v.min()) * span + w, return_inverse=True
        )
        path_keys, path_idx = np.unique(bigram_idx * span + u, return_inverse=True)
        return cls(
            bigram_keys // span + v.min(),
            bigram_keys % span,
            *divmod(path_keys, span),
            _sum_by_group(path_idx, counts),
        )

    def packed(self, shard: int) -> Columns:
        """Pack the counts into one payload, delta-encoding the bigram ids to save space."""
        v_deltas = np.diff(self.v, prepend=0)
        w_deltas = np.where(v_deltas > 0, self.w + 1, np.diff(self.w, prepend=-1))
        deltas = np.zeros((2, len(self.u)), np.int64)
        deltas[:, run_offsets(self.pair)[:-1]] = v_deltas, w_deltas
        return pack_records(np.full(len(self.u), shard), [*deltas, self.u, self.count])

    @classmethod
    def unpacked(cls, payload: pa.Array) -> _ShardCounts:
        """Decode a payload produced by `packed`. Empty input returns empty counts."""
        v_deltas, w_deltas, u, counts = _unpack_or_empty(payload, columns=4)
        is_new_bigram = w_deltas > 0
        v = np.cumsum(v_deltas[is_new_bigram])
        w_deltas = w_deltas[is_new_bigram]
        w_cumsum = lengths_to_offsets(w_deltas)
        v_offsets = run_offsets(v)
        w = w_cumsum[1:] - w_cumsum[v_offsets[:-1]].repeat(np.diff(v_offsets)) - 1
        return cls(v, w, np.cumsum(is_new_bigram) - 1, u, counts)

    def spent_by_words(self, discount: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each v whose bigrams retain mass after discounting, along with that mass."""
        words, word_idx = np.unique(self.v, return_inverse=True)
        retained_mass = np.bincount(
            word_idx, (_sum_by_group(self.pair, self.count) - discount).clip(0)
        )
        return words[retained_mass > 0], retained_mass[retained_mass > 0]

    def contexts(
        self, trigram_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected paths' sorted distinct (u, v) contexts and the inverse indices."""
        min_v, span = (self.v[0], self.v[-1] - self.v[0] + 1) if len(self.v) else (0, 1)
        keys = self.u[trigram_mask] * span + (self.v[self.pair[trigram_mask]] - min_v)
        keys, context_idx = np.unique(keys, return_inverse=True)
        return keys // span, keys % span + min_v, context_idx


def _count_ngrams(
    encoded_docs: DataFrame, layout: Broadcast[ModelLayout], discount: float
) -> DataFrame:
    """Count n-grams, returning one packed `_ShardCounts` per shard in the ``parcel`` column.

    For each ``v`` that spans several shards, extra rows give its per-shard retained mass in
    ``spent``.
    """

    def emit_partial_counts(tokens: pa.Array) -> Iterator[Columns]:
        paths = layout.value.paths(tokens, np.ones(len(tokens), np.int64))
        yield layout.value.to_shards(_merge_path_counts(paths))

    schema = f"{PACKED_RECORDS_SCHEMA}, v long, spent double, first_shard long, last_shard long"
    output_schema = arrow_schema(schema)

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        paths = np.empty((4, 0), np.int64)
        merge_threshold = 2 * layout.value.shard_tokens
        for new_paths in _unpack_batches(batches):
            paths = np.hstack([paths, new_paths])
            if paths.shape[1] > merge_threshold:
                paths = np.stack(_merge_path_counts(paths))
                merge_threshold = max(merge_threshold, 2 * paths.shape[1])
        counts = _ShardCounts.of(paths, span=layout.value.frequencies.unknown_id + 1)
        yield record_batch(counts.packed(key[0].as_py()), output_schema)
        words, retained_mass = counts.spent_by_words(discount)
        first, last = layout.value.shard_ranges(words)
        columns = {
            "v": words,
            "spent": retained_mass,
            "first_shard": first,
            "last_shard": last,
        }
        yield record_batch(columns, output_schema).filter(first < last)

    partial_counts = map_slices(
        encoded_docs.select("tokens"),
        emit_partial_counts,
        PACKED_RECORDS_SCHEMA,
        _TOKEN_BYTES_PER_STEP,
    )
    # Shard payloads are large, so repartition to keep only a few in each output file.
    partial_counts = partial_counts.repartition(max(layout.value.shards, 1), "address")
    return partial_counts.groupBy("address").applyInArrow(merge_counts, schema)


def _merge_path_counts(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the counts of duplicate paths, sorting by hash to make them adjacent."""
    v, w, u = (ids.view(np.uint64) for ids in paths[:3])
    order = np.argsort((v * GOLDEN_RATIO_64 + w) * GOLDEN_RATIO_64 + u)
    v, w, u, counts = (col[order] for col in paths)
    run_starts = np.ones(len(order), bool)
    run_starts[1:] = (v[1:] != v[:-1]) | (w[1:] != w[:-1]) | (u[1:] != u[:-1])
    run_starts = np.flatnonzero(run_starts)
    return [
        v[run_starts],
        w[run_starts],
        u[run_starts],
        np.add.reduceat(counts, run_starts),
    ]


def _compute_backoff_mass(
    counts: DataFrame, layout: Broadcast[ModelLayout], discount: float
) -> DataFrame:
    """Compute the backoff mass of each bigram context for every shard that needs it.

    The mass is stored as two integers: the number of successors kept after discounting, and the
    total count of those pruned. Shards send partial sums to the shard that owns the bigram. The
    owner keeps the totals under ``part`` "pairs" and returns them to the source shards under
    "contexts". Totals preserve bigram order, so they need no ids.
    """

    def emit_partial_sums(payloads: pa.Array, shards: pa.Array) -> Iterator[Columns]:
        for row, shard in enumerate(shards.to_pylist()):
            shard_counts = _ShardCounts.unpacked(payloads[row : row + 1])
            trigram_mask = shard_counts.u != layout.value.frequencies.unknown_id
            (u, v, context_idx), trigram_counts = (
                shard_counts.contexts(trigram_mask),
                shard_counts.count[trigram_mask],
            )
            partial_sums = _sum_by_group(
                context_idx, trigram_counts > discount
            ), _sum_by_group(context_idx, trigram_counts * (trigram_counts <= discount))
            yield layout.value.to_shards([u, v, np.full(len(u), shard), *partial_sums])

    schema = f"{PACKED_RECORDS_SCHEMA}, part string"
    output_schema = arrow_schema(schema)

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        u, v, source_shards, *partial_sums = np.hstack(list(_unpack_batches(batches)))
        _, context_idx = np.unique(
            (u - u.min()) * (v.max() + 1) + v, return_inverse=True
        )
        num_kept, pruned_mass = (
            _sum_by_group(context_idx, col) for col in partial_sums
        )
        owner_shards = np.full(len(u), key[0].as_py())
        for part, packed in (
            (
                "pairs",
                pack_records(owner_shards[: len(num_kept)], [num_kept, pruned_mass]),
            ),
            (
                "contexts",
                pack_records(
                    source_shards,
                    [owner_shards, num_kept[context_idx], pruned_mass[context_idx]],
                ),
            ),
        ):
            yield record_batch(
                packed | {"part": [part] * len(packed["parcel"])}, output_schema
            )

    packed_counts = counts.filter("parcel IS NOT NULL").select("parcel", "address")
    partial_mass = map_slices(
        packed_counts, emit_partial_sums, PACKED_RECORDS_SCHEMA, _PAYLOAD_BYTES_PER_STEP
    )
    return partial_mass.groupBy("address").applyInArrow(merge_sums, schema)


def _build_shards(
    counts: DataFrame,
    backoff_mass: DataFrame,
    layout: Broadcast[ModelLayout],
    discount: float,
) -> DataFrame:
    """Write each shard's trie and return its node count per level."""
    schema = "shard long, words long, pairs long, triples long"
    output_schema = arrow_schema(schema)

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = rows["address"][0].as_py()
        trie = _build_smoothed_trie(rows, layout.value, discount)
        trie.save(layout.value.shard_file(shard))
        stats = [shard, *(len(level.words) - 1 for level in trie.levels)]
        return pa.table([[value] for value in stats], schema=output_schema)

    cross_shard_totals = (
        counts.filter("v IS NOT NULL")
        .groupBy("v", "first_shard", "last_shard")
        .agg(F.sum("spent").alias("spent"))
        .selectExpr(
            "explode(sequence(first_shard, last_shard)) AS address", "v", "spent"
        )
    )
    rows = counts.filter("parcel IS NOT NULL").selectExpr(
        "parcel", "address", "'counts' AS part"
    )
    all_shards = counts.sparkSession.range(layout.value.shards).toDF("address")
    for df in (backoff_mass, cross_shard_totals, all_shards):
        rows = rows.unionByName(df, allowMissingColumns=True)
    return rows.groupBy("address").applyInArrow(build_shard, schema)


def _build_smoothed_trie(
    rows: pa.Table, layout: ModelLayout, discount: float
) -> NgramTrie:
    frequencies = layout.frequencies

    def get_payloads(part: str) -> pa.Array:
        return rows["parcel"].filter(pc.equal(rows["part"], part))

    def quantise_log(ratios: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(ratios) * layout.steps_per_decade).astype(np.int64)

    shard_counts = _ShardCounts.unpacked(get_payloads("counts"))
    cross_shard_totals = rows.select(["v", "spent"]).drop_null()
    words, retained_mass = shard_counts.spent_by_words(discount)
    # Cross-shard totals come first, so deduplication keeps them over this shard's partial sums.
    words, first_idx = np.unique(
        np.append(cross_shard_totals["v"].to_numpy(), words), return_index=True
    )
    word_counts = frequencies.count(words)
    backoff_mass = (
        word_counts
        - np.append(cross_shard_totals["spent"].to_numpy(), retained_mass)[first_idx]
    )
    unigram_level = Level.of(
        np.zeros_like(words), words, quantise_log(backoff_mass / word_counts), above=1
    )

    bigram_counts = _sum_by_group(shard_counts.pair, shard_counts.count)
    num_kept, pruned_mass = _unpack_or_empty(get_payloads("pairs"), columns=2)
    # A bigram that ends a text has no successors, so its entire count is backoff mass.
    bigram_backoff = bigram_counts.astype(float)
    bigram_backoff[shard_counts.w != frequencies.end_id] = (
        num_kept * discount + pruned_mass
    )
    bigram_mask = bigram_counts > discount
    parents = np.searchsorted(words, shard_counts.v[bigram_mask])
    w = shard_counts.w[bigram_mask]
    bigram_counts = bigram_counts[bigram_mask]
    discounted_counts = bigram_counts - discount
    lower_order_mass = backoff_mass[parents] * frequencies.probability(
        frequencies.count(w)
    )
    bigram_probs = (discounted_counts + lower_order_mass) / word_counts[parents]
    weights = quantise_log(
        (1 + discounted_counts / lower_order_mass)
        * bigram_backoff[bigram_mask]
        / bigram_counts
    )
    bigram_level = Level.of(parents, w, weights, above=len(words))

    trigram_mask = shard_counts.u != frequencies.unknown_id
    u, v, context_idx = shard_counts.contexts(trigram_mask)
    owner_shards, num_kept, pruned_mass = _unpack_or_empty(
        get_payloads("contexts"), columns=3
    )
    request_order, response_order = (
        np.argsort(keys, kind="stable")
        for keys in (layout.shards_of(u, v), owner_shards)
    )
    backoff_mass = np.empty(len(u))
    backoff_mass[request_order] = (num_kept * discount + pruned_mass)[response_order]
    backoff_mass = backoff_mass[
        context_idx[shard_counts.count[trigram_mask] > discount]
    ]
    trigram_mask &= shard_counts.count > discount
    parents = (np.cumsum(bigram_mask) - 1)[shard_counts.pair[trigram_mask]]
    weights = quantise_log(
        1
        + (shard_counts.count[trigram_mask] - discount)
        / (backoff_mass * bigram_probs[parents])
    )
    return NgramTrie(
        [
            unigram_level,
            bigram_level,
            Level.of(parents, shard_counts.u[trigram_mask], weights, above=len(w)),
        ]
    )


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups, values).astype(np.int64)


def _unpack_or_empty(payloads: pa.Array, columns: int) -> np.ndarray:
    return (
        unpack_records(payloads) if len(payloads) else np.empty((columns, 0), np.int64)
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row_slice in slice_by_size(batch["parcel"], _PAYLOAD_BYTES_PER_STEP):
            yield unpack_records(batch["parcel"][row_slice])
