"""Mix the sources of a corpus by target weights into shuffled shards.

Each source is a stream of its documents in pseudo-random order, repeated until it meets its target
and split into blocks. A binary tree divides the sources' exact block quotas among the shards: every
node gives its left half a multivariate hypergeometric sample, equivalent to a global shuffle of the
blocks. Each shard computes its own quotas by descending from the root, takes that many blocks from
a permutation of each source, and shuffles them locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shelfwave.llm.batches import Columns, map_batches, map_texts, concat_ranges
from shelfwave.llm.grouping import look_up, with_exclusive_prefix_sum
from shelfwave.llm.staging import stage
from shelfwave.llm.words import WordBatch

Source = str | None
Weights = Callable[[Sequence[Source]], Mapping[Source, float]]

# NumPy's sampler needs fewer than a billion items, so the block size grows to respect this limit.
_MAX_BLOCKS = 500_000_000


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total_words`` by weight, redistributing any excess over ``max_epochs`` * size."""
    source_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("Weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total_words)
    remaining_weight = sum(source_weights.values())
    for source in sorted(
        filter(source_weights.get, sizes), key=lambda s: sizes[s] / source_weights[s]
    ):
        cap = Fraction(max_epochs) * sizes[source]
        targets[source] = min(
            cap, remaining_words * source_weights[source] / remaining_weight
        )
        remaining_words -= targets[source]
        remaining_weight -= source_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    A node's sample depends only on the seed and its shard range, so all shards agree on it.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    start = 0
    end = n_shards
    while end - start > 1:
        middle = (start + end) // 2
        n_left_blocks = (
            total_blocks * middle // n_shards - total_blocks * start // n_shards
        )
        rng = np.random.default_rng([seed, start, end])
        left_quotas = rng.multivariate_hypergeometric(quotas, n_left_blocks)
        if shard < middle:
            quotas, end = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            start = middle
    return offsets, quotas


class SourceMix:
    """A weighted mix of ``docs`` (``doc_id``, ``text`` and ``source``), measured in words.

    ``weight_fn`` receives the sources, sorted by code point with null last, and returns their
    weights; omitted sources are not used. The mix is ``share`` times the corpus size, or less if
    all sources reach ``max_epochs``. Each source meets its target, rounded down, by truncating its
    last document. Only one count per source is collected to the driver. The mix is deterministic
    for a given seed.

    Texts are counted in full; those that are null or have no words have size 0 and are never
    sampled. A null source is a separate source. Every row is a document, even with a null or
    duplicate id. Empty input gives an empty mix, and other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: Weights,
        share: float = 1.0,
        max_epochs: float = 3,
        block_words: int = 2048,
        shard_blocks: int = 4096,
        seed: int = 0,
    ):
        spark = docs.sparkSession
        self._docs = docs
        doc_sizes = stage(_compute_doc_sizes(docs))
        source_sizes = dict(doc_sizes.groupBy("source").agg(F.sum("size")).collect())
        sources = sorted(source_sizes, key=lambda source: (source is None, source))
        total_words = Fraction(share) * sum(source_sizes.values())
        targets = compute_source_targets(
            source_sizes, weight_fn(sources), total_words, max_epochs
        )

        source_plan = spark.createDataFrame(
            pa.table(
                {
                    "source_key": pa.array(
                        [[s] for s in sources], pa.list_(pa.string())
                    ),
                    "source_no": pa.array(range(len(sources)), pa.int32()),
                    "source_size": pa.array(
                        [source_sizes[s] for s in sources], pa.int64()
                    ),
                    "target": pa.array(
                        [float(targets[s]) for s in sources], pa.float64()
                    ),
                    "wanted": pa.array([int(targets[s]) for s in sources], pa.int64()),
                }
            )
        )
        # Wrap the source in an array to make the join key null-safe.
        keyed = doc_sizes.withColumn("source_key", array("source"))
        id_cols = ["doc_id", "text_tag", "size"]
        with_targets = look_up(keyed, source_plan, "source_key", id_cols).drop(
            "source_key"
        )
        self._streams = stage(
            with_exclusive_prefix_sum(
                stage(with_targets), "source_no", id_cols, col("size"), "start", seed
            )
        )

        self._seed = seed
        self._block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))
        self._quotas = [
            -(-int(targets[source]) // self._block_words) for source in sources
        ]
        self._n_shards = -(-sum(self._quotas) // shard_blocks)

    def draws(self) -> DataFrame:
        """Return each document draw with its ``epoch``, ``words`` used, ``shard``, ``position``."""
        return self._placed().select(
            "doc_id", "source", "epoch", "words", "shard", "position"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, ``source_size`` and ``target``."""
        join_keys = ["source_no", "start", "size"]
        words_taken = (
            self._dealt().groupBy(*join_keys).agg(F.sum("words").alias("taken"))
        )
        return self._streams.join(words_taken, join_keys, "left").select(
            *["doc_id", "size", "source_size", "target"],
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` once per draw, partitioned by shard and in shuffled order.

        Texts are not truncated: a source's last document is included if at least half is sampled.
        """
        included_draws = self._placed().where(2 * col("words") >= col("size"))
        unique_docs = self._docs.select(
            _doc_identity(F.hash("text")), struct("*").alias("row")
        ).dropDuplicates(["identity"])
        return (
            included_draws.select(_doc_identity(col("text_tag")), "shard", "position")
            .join(unique_docs, "identity")
            .repartitionById(max(self._n_shards, 1), col("shard").cast("int"))
            .sortWithinPartitions("shard", "position")
            .select("row.*")
        )

    def _placed(self) -> DataFrame:
        draw_keys = ["source_no", "start", "epoch"]
        shuffle_window = Window.partitionBy("shard").orderBy(
            xxhash64(lit(self._seed), *draw_keys), *draw_keys
        )
        return self._dealt().withColumn(
            "position", row_number().over(shuffle_window) - 1
        )

    def _dealt(self) -> DataFrame:
        """Return each document draw, assigned to the shard of the block where it starts."""
        last_epoch = expr("(wanted - 1 - start) div source_size")
        offset = col("epoch") * col("source_size") + col("start")
        draws = (
            self._streams.where((col("size") > 0) & (col("start") < col("wanted")))
            .withColumn("epoch", explode(sequence(lit(0).cast("long"), last_epoch)))
            .withColumns(
                {"offset": offset, "words": least("size", col("wanted") - offset)}
            )
            .withColumn("block", expr(f"`offset` div {self._block_words}"))
        )
        blocks = _assign_blocks_to_shards(
            draws.sparkSession, self._quotas, self._n_shards, self._seed
        )
        # Force a sort-merge join: Spark would size the blocks by shard count and broadcast them.
        return draws.join(blocks.hint("merge"), ["source_no", "block"])


def _doc_identity(text_hash: Column) -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        "source",
        text_hash.alias("text_tag"),
    ).alias("identity")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> Columns:
        passthrough = {name: batch[name] for name in ("doc_id", "source", "text_tag")}
        return {**passthrough, "size": WordBatch(batch["text"]).counts}

    texts = docs.select(
        col("doc_id").cast("long"), "source", F.hash("text").alias("text_tag"), "text"
    )
    return map_texts(
        texts, count_words, "doc_id long, source string, text_tag int, size long"
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], n_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for every ``source_no`` and ``block``."""
    block_counts = np.array(quotas, np.int64)
    strides = np.array([_coprime_stride(quota) for quota in quotas], np.int64)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quotas(
                    block_counts, n_shards, shard, seed
                )
                source_idx = np.repeat(np.arange(len(block_counts)), counts)
                permuted = (
                    concat_ranges(offsets, counts)
                    * strides[source_idx]
                    % block_counts[source_idx]
                )
                yield {
                    "shard": np.full(len(source_idx), shard),
                    "source_no": source_idx,
                    "block": permuted,
                }

    return map_batches(
        spark.range(n_shards), assign_blocks, "shard long, source_no int, block long"
    )


def _coprime_stride(n_blocks: int) -> int:
    """Return a stride that visits every block once and spreads consecutive draws evenly."""
    stride = round(n_blocks * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, n_blocks) != 1:
        stride += 1
    return stride
