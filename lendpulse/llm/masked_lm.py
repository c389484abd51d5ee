"""Score documents by masked pseudo-likelihood: how well each token is predicted from its left and right context.

The corpus is encoded once, and its sequences are randomly assigned to shards (`lane`) of a fixed token count. In each
training round (`turn`), one network replica is trained per shard and the replicas are averaged. The first round has
one shard and each later round grows by 50%, so the early updates, which are the largest, run sequentially. The
schedule depends only on the token count. Partitioning affects only which sequences share a shard, like a new seed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, log, pmod, try_divide, xxhash64

from lendpulse.llm.batches import Batches, slice_batches, tree_sum, sanitize_text
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.token_lines import (
    MAX_IN_MEMORY_IDS,
    Vocabulary,
    build_vocabulary,
    encode,
    iter_line_ids,
)
from lendpulse.llm.token_tree import PAD_ID
from lendpulse.llm.window_network import CONTEXT_RADIUS, NetworkShape, WindowNetwork
from lendpulse.session import materialize

TOKENS_PER_REPLICA = 1 << 19
MAX_REPLICAS_PER_ROUND = 8192

_ROUND_GROWTH_FACTOR = 1.5
# Adjacent shards are co-located once there are more than this many per task, with at most this many per file.
_REPLICAS_PER_GROUP = 32
_PARTIAL_SCORES_SCHEMA = (
    "row bigint, doc_id bigint, n_tokens bigint, pseudo_log_likelihood double"
)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A fitted model: its vocabulary, network shape and parameters, and encoded training corpus."""

    vocabulary: Vocabulary
    shape: NetworkShape
    parameters: np.ndarray
    corpus: DataFrame


def fit_masked_model(
    documents: DataFrame,
    epochs: int = 1,
    tokens_per_replica: int = TOKENS_PER_REPLICA,
    max_replicas: int = MAX_REPLICAS_PER_ROUND,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Build a vocabulary from the full texts and train the network on every token once per epoch.

    Each round averages up to `max_replicas` replicas, each trained on about `tokens_per_replica` tokens.
    Rows are not deduplicated. A corpus with no tokens produces an untrained model.
    """
    texts = _select_texts(documents)
    vocabulary = build_vocabulary(texts.select("text"))
    num_shards = math.ceil(vocabulary.tree.uses.sum() / tokens_per_replica)
    num_partitions = _get_shuffle_partitions(documents)
    sequence_hash = xxhash64("line", lit(seed))
    shard_id = pmod(sequence_hash, lit(num_shards))
    group_size = min(
        1 + num_shards // (num_partitions * _REPLICAS_PER_GROUP), _REPLICAS_PER_GROUP
    )
    round_col = floor(
        log(_ROUND_GROWTH_FACTOR, 1 + (_ROUND_GROWTH_FACTOR - 1) * (shard_id + 0.5))
    ) + floor(shard_id / max_replicas)
    sequences = encode(
        texts,
        vocabulary,
        floor(shard_id / group_size),
        max(num_partitions, num_shards // _REPLICAS_PER_GROUP),
    )
    sequences = sequences.withColumns(
        {"lane": shard_id, "turn": round_col}
    ).sortWithinPartitions("turn", "lane", sequence_hash)
    sequences = materialize(sequences, "turn", compression="zstd")

    shape = NetworkShape(vocabulary.tree)
    parameters = shape.initial(seed)
    for (round_id,) in sorted(sequences.select("turn").distinct().collect()) * epochs:
        round_df = sequences.filter(col("turn") == round_id).select(
            "lane", "ids", "joined"
        )
        delta_sum = tree_sum(
            round_df,
            partial(_compute_parameter_deltas, shape, parameters),
            len(parameters) + 1,
            np.float32,
        )
        parameters = (parameters + delta_sum[:-1] / delta_sum[-1]).astype(np.float32)
    return MaskedLanguageModel(vocabulary, shape, parameters, sequences)


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_parameter_deltas(
    shape: NetworkShape, parameters: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    """Train a replica per shard and yield its parameter delta weighted by sequence count, with that count appended."""
    sequences = (
        pair
        for batch in slice_batches(batches, "ids")
        for pair in zip(batch["lane"].to_pylist(), iter_line_ids(batch))
    )
    for _, shard in groupby(sequences, key=lambda pair: pair[0]):
        network = WindowNetwork(shape, parameters)
        sequence_count = 0
        for _, sequence in shard:
            network.learn(sequence)
            sequence_count += 1
        yield np.append(network.parameters - parameters, 1) * sequence_count


def score_documents(
    documents: DataFrame,
    model: MaskedLanguageModel,
    max_in_memory_ids: int = MAX_IN_MEMORY_IDS,
) -> DataFrame:
    """Return `(doc_id, pseudo_perplexity, pseudo_log_likelihood, n_tokens)` for each full text, using natural logs.

    Tasks keep tokens with ids below `max_in_memory_ids` in memory; this limit does not affect the scores. All
    out-of-vocabulary tokens map to a single unknown token with an assumed corpus frequency of 1.

    Null texts and texts with no tokens have a log-likelihood of 0 and a null perplexity. Each input row produces one
    output row, including duplicates and null ids. Empty input returns no rows, and extra columns are ignored. A long
    text is tokenized in full, using a few dozen times its size in memory, and is then scored across many tasks.
    """
    return _score_sequences(
        encode(
            _select_texts(documents),
            model.vocabulary,
            col("line"),
            _get_shuffle_partitions(documents),
            max_in_memory_ids,
        ),
        model,
    )


def score_corpus(model: MaskedLanguageModel) -> DataFrame:
    """Score the model's training documents as `score_documents` would, without re-encoding them."""
    return _score_sequences(model.corpus, model)


def _score_sequences(sequences: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    partial_scores = sequences.select("texts", "ids", "joined").mapInArrow(
        partial(_sum_log_probabilities, model.shape, model.parameters),
        _PARTIAL_SCORES_SCHEMA,
    )
    totals = {name: F.sum(name) for name in ("pseudo_log_likelihood", "n_tokens")}
    columns = {"pseudo_perplexity": exp(-try_divide(*totals.values())), **totals}
    return (
        partial_scores.groupBy("row", "doc_id")
        .agg(*(column.alias(name) for name, column in columns.items()))
        .drop("row")
    )


def _sum_log_probabilities(
    shape: NetworkShape, parameters: np.ndarray, batches: Batches
) -> Batches:
    """Yield the token count and summed log-probability of each text fragment packed into a sequence."""
    network = WindowNetwork(shape, parameters)
    for batch in slice_batches(batches, "ids"):
        row_id, doc_id, starts = batch["texts"].flatten().flatten()
        starts_by_sequence = np.split(
            starts.to_numpy(), np.cumsum(batch["texts"].value_lengths().to_numpy())[:-1]
        )
        counts, sums = [], []
        for sequence, text_starts in zip(
            iter_line_ids(batch), starts_by_sequence, strict=True
        ):
            counts.append(
                np.add.reduceat(
                    sequence[CONTEXT_RADIUS:-CONTEXT_RADIUS] != PAD_ID,
                    text_starts,
                    dtype=np.int64,
                )
            )
            sums.append(
                np.add.reduceat(
                    network.log_probabilities(sequence), text_starts, dtype=float
                )
            )
        columns = [row_id, doc_id, np.concatenate(counts), np.concatenate(sums)]
        yield pa.record_batch(
            columns, names=["row", "doc_id", "n_tokens", "pseudo_log_likelihood"]
        )


@corpus_job
def run_pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Train the masked language model on all documents and score each one."""
    return score_corpus(fit_masked_model(read_table(spark, folder, "documents")))
