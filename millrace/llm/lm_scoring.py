"""Document scoring with a recurrent language model trained on the corpus.

Tokens are lowercased words plus one EOS token per document. The network (``gru``) models the most
frequent tokens and maps all others to one out-of-vocabulary (OOV) id. The OOV probability is split
among rare tokens in proportion to their add-one smoothed training counts, so the counts of all
tokens are kept in a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from millrace.llm.arrays import list_array, segment_sums, unpack_lists
from millrace.llm.gru import EOS_ID, Network
from millrace.llm.learning import Adam
from millrace.llm.tables import repartition_small_input, stored_result
from millrace.llm.text import SLICE_BYTES, Words, batch_slices, batch_indices_by_length
from millrace.operators.lookup import lookup_join
from millrace.session import materialize

# (fraction of documents, learning rate) for each training round. Model replicas average well
# once a short warm-up round has given them a common starting point.
ROUNDS = ((0.1, 0.02), (0.3, 0.01), (0.6, 0.005))

# Words are never empty, so the empty token is safe to use as EOS.
_EOS_TOKEN = b""
_COMMON_TOKEN_BYTES = 64
_BLOCK_WEIGHTS = 1024
_BLOCK_SUMS_SCHEMA = "block int, tokens long, sums array<double>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``tokens`` and their ``counts``, with EOS first and the rest by descending count.

    The first ``modelled`` tokens have their own network ids, and ``modelled`` itself is the OOV id.
    ``total`` and ``distinct`` are computed over all training tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    modelled: int
    total: int
    distinct: int

    def rank(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each token's index in ``tokens``, the text offsets, and the unmatched tokens.

        Unmatched tokens get the index ``len(tokens)``.
        """
        words = Words(texts)
        vocab_ranks = pc.index_in(words.vocabulary, self.tokens).fill_null(
            len(self.tokens)
        )
        ranks = vocab_ranks.to_numpy()[words.codes]
        unmatched = words.vocabulary.take(words.codes[ranks == len(self.tokens)]).cast(
            pa.binary()
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        return np.insert(ranks, words.offsets[1:], EOS_ID), offsets, unmatched

    def id_counts(self) -> np.ndarray:
        """Return add-one smoothed counts per id. The last (OOV) includes 1 for unseen tokens."""
        smoothed = self.counts[: self.modelled] + 1
        return np.append(
            smoothed, max(self.total + self.distinct + 1 - smoothed.sum(), 1)
        )


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network and the ``counts(token, n)`` table of all training tokens."""

    counts: DataFrame
    lexicon: Lexicon
    network: Network
    weights: np.ndarray


@stored_result
def _token_counts(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [pa.table({"token": [_EOS_TOKEN], "n": [len(batch)]})]
            for rows in batch_slices(batch["text"], 2 * SLICE_BYTES):
                words = Words(batch["text"][rows])
                tokens = words.vocabulary.cast(pa.binary())
                tables.append(
                    pa.table({"token": tokens, "n": np.bincount(words.codes)})
                )
            grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
            yield from grouped.aggregate([("n", "sum")]).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token binary, n_sum long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n_sum").alias("n"))


def _build_lexicon(counts: DataFrame, max_tokens: int, vocab_size: int) -> Lexicon:
    """Collect up to ``max_tokens`` frequent tokens. A histogram cutoff avoids a global sort."""
    band = floor(8 * log2("n")).alias("band")
    bands = sorted(
        counts.groupBy(band).agg(count("*"), F.sum("n")).collect(), reverse=True
    )
    cumulative = np.cumsum([row[1] for row in bands])
    cutoff = max(
        (row.band for row, size in zip(bands, cumulative) if size > max_tokens),
        default=-1,
    )
    is_eos = col("token") == lit(_EOS_TOKEN)
    table = counts.filter(
        is_eos | (band > cutoff) & (length("token") <= _COMMON_TOKEN_BYTES)
    )
    table = table.withColumn("is_end", is_eos).toArrow()
    table = table.sort_by(
        [("is_end", "descending"), ("n", "descending"), ("token", "ascending")]
    )
    if not len(table):
        table = pa.table({"token": [_EOS_TOKEN], "n": [0]})
    return Lexicon(
        table["token"].combine_chunks().cast(pa.large_binary()),
        table["n"].to_numpy(),
        min(vocab_size, len(table)),
        total=sum(row[2] for row in bands),
        distinct=sum(row[1] for row in bands),
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate token counts and weight sums per block in one streaming pass."""
    totals: dict[int, tuple] = {}
    for batch in batches:
        values, offsets = unpack_lists(batch["sums"])
        rows = zip(
            batch["block"].to_pylist(),
            batch["tokens"].to_pylist(),
            np.split(values, offsets[1:-1]),
        )
        for block, n_tokens, sums in rows:
            acc_tokens, acc_sums = totals.get(block, (0, 0))
            totals[block] = (acc_tokens + n_tokens, acc_sums + sums)
    for block, (n_tokens, sums) in totals.items():
        yield pa.record_batch(
            {"block": np.int32([block]), "tokens": [n_tokens], "sums": [sums]}
        )


def _train_round(
    texts: DataFrame,
    lexicon: Lexicon,
    network: Network,
    weights: np.ndarray,
    learning_rate: float,
    window: int,
) -> np.ndarray:
    """Train one model replica per partition and average them, weighted by token count."""
    model_lexicon = replace(
        lexicon,
        tokens=pa.concat_arrays([lexicon.tokens[: lexicon.modelled]]),
        counts=None,
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(weights, learning_rate)
        n_tokens = 0
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                ids, _, _ = model_lexicon.rank(batch["text"][rows])
                network.train(optimizer, ids, window)
                n_tokens += len(ids)
        if n_tokens:
            block_offsets = [*range(0, len(weights), _BLOCK_WEIGHTS), len(weights)]
            sums = list_array(block_offsets, optimizer.weights.astype(float) * n_tokens)
            block_ids = np.arange(len(sums), dtype=np.int32)
            yield pa.record_batch(
                {"block": block_ids, "tokens": [n_tokens] * len(sums), "sums": sums}
            )

    replicas = texts.mapInArrow(train_partition, _BLOCK_SUMS_SCHEMA)
    totals = (
        replicas.repartition("block")
        .mapInArrow(_sum_blocks, _BLOCK_SUMS_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    if not len(totals):
        return weights
    sums, _ = unpack_lists(totals["sums"].combine_chunks())
    return (sums / totals["tokens"][0].as_py()).astype(np.float32)


def train_recurrent_model(
    docs: DataFrame,
    vocabulary: int = 2048,
    hidden_size: int = 16,
    n_classes: int = 24,
    window: int = 16,
    rounds: Sequence[tuple[float, float]] = ROUNDS,
    common_tokens: int = 2**18,
) -> RecurrentModel:
    """Count all tokens in ``docs`` and train the network for one epoch.

    The network models the ``vocabulary`` most frequent tokens, and backpropagation is truncated to
    ``window`` steps. Counts for up to ``common_tokens`` tokens are serialized with each task; the
    rest are joined. Counts are exact; weights vary slightly with the partitioning of ``docs``.

    Null text is treated as empty and yields only EOS. Empty input leaves the network untrained.
    """
    if not 0 < vocabulary < 2**16:
        raise ValueError("vocabulary must lie between 1 and 65535")
    texts = repartition_small_input(docs).select("doc_id", "text")
    counts = _token_counts(texts)
    lexicon = _build_lexicon(counts, common_tokens, vocabulary)
    network = Network.for_counts(lexicon.id_counts(), hidden_size, n_classes)
    weights = network.initial_weights(lexicon.id_counts())
    split_key = pmod(xxhash64("doc_id"), lit(2**20)) / 2**20
    bounds = np.cumsum([0, *(fraction for fraction, _ in rounds)])
    bounds = (bounds / bounds[-1]).tolist()
    for low, high, (_, learning_rate) in zip(bounds, bounds[1:], rounds):
        round_texts = texts.filter((split_key >= low) & (split_key < high)).select(
            "text"
        )
        weights = _train_round(
            round_texts, lexicon, network, weights, learning_rate, window
        )
    return RecurrentModel(counts, lexicon, network, weights)


@stored_result
def score_documents(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity)`` per row.

    ``score`` is the model's log10 probability of the full text including EOS, and ``base_score`` is
    the add-one smoothed unigram baseline. ``n_known`` counts the tokens seen in training.

    Null or empty text has a single EOS token. Rows are scored independently, even with null or
    duplicate ids. Other columns are ignored.
    """
    lexicon = model.lexicon
    network = model.network
    weights = model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
        oov_log_probs = log_counts - np.log10(lexicon.id_counts()[-1])
        oov_log_probs[: lexicon.modelled] = 0
        for batch in batches:
            for rows in batch_indices_by_length(batch["text"]):
                ranks, offsets, unmatched = lexicon.rank(batch["text"].take(rows))
                ids = np.minimum(ranks, lexicon.modelled)
                scores = network.log_probabilities(weights, ids, offsets) / math.log(10)
                unmatched_idx = np.flatnonzero(ranks == len(lexicon.tokens))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "n_tokens": np.diff(offsets),
                        "n_known": segment_sums(
                            (log_counts > 0)[ranks], offsets, np.int64
                        ),
                        "log_counts": segment_sums(log_counts[ranks], offsets),
                        "score": segment_sums(scores + oov_log_probs[ranks], offsets),
                        "others": list_array(
                            np.searchsorted(unmatched_idx, offsets), unmatched
                        ),
                    }
                )

    scored = (
        repartition_small_input(docs)
        .select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, n_known long, log_counts double, score double, "
            "others array<binary>",
        )
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_tokens = scored.select("row", explode("others").alias("token"))
    matched = lookup_join(
        rare_tokens, model.counts, ["token"], "inner", stored=True
    ).groupBy("row")
    matched = matched.agg(
        count("*").alias("found"), F.sum(log10(col("n") + 1)).alias("gain")
    )
    adjustment = coalesce("gain", lit(0.0))
    log_total = math.log10(lexicon.total + lexicon.distinct + 1)
    result = scored.join(matched, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
        lit(lexicon.total).cast("long").alias("train_tokens"),
        (col("log_counts") + adjustment - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("score") + adjustment).alias("score"),
    )
    return result.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
