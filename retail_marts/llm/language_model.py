"""Train an n-gram model on a full corpus, store it as Elias-Fano tries, and score texts with it.

A text is tokenized into words, with A to Z lowercased, plus one end-of-text token that also serves
as the context of the first word. Smoothing is interpolated absolute discounting, down to add-k
unigrams, where followers(h) is the number of distinct words seen after context h:

    P(w | h) = max(c(h w) - D, 0) / c(h) + D * followers(h) / c(h) * P(w | h without its first word)

The model is not pruned, so it grows with the corpus and is never broadcast. N-grams are sharded by
their first two words, and a block of texts is scored by shuffling its distinct n-grams to their
shards. To limit skew, n-grams that start with a hot bigram are also partitioned by their third word,
and the counts of the hot bigrams are stored in a small separate list.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, inline, lit

from retail_marts.llm.arrays import (
    distinct_rows,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    run_length_encode,
    mix64,
    stable_argsort,
)
from retail_marts.llm.cells import (
    CELL_SCHEMA,
    ShuffleRouter,
    unpack_ordered_responses,
    entries,
    build_reply_address,
)
from retail_marts.llm.expressions import assign_fold
from retail_marts.llm.ngram_trie import (
    CODE_OF_ONE,
    CODE_OF_ZERO,
    VALUE_OF_CODE,
    build_child_pointers,
    encode_levels,
    open_trie,
    find_prefix_starts,
    quantise,
    write_trie,
)
from retail_marts.llm.runtime import (
    choose_num_partitions,
    ship_library,
    materialize,
    materialize_at,
)
from retail_marts.llm.tables import read_documents
from retail_marts.llm.vocabulary import (
    Block,
    Vocabulary,
    build_vocabulary,
    iter_rows,
    route_follower_counts,
    build_hashed_blocks,
    assign_word_ids,
    with_follower_counts,
)
from retail_marts.sources.storage import Folder, working_folder

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SHARD_SCHEMA = f"bucket long, file string, by_word array<struct<{CELL_SCHEMA}>>, by_pair map<long, long>"

# The hot bigram list is capped. A bigram that is left off it simply stays in a single shard.
_MAX_HOT_BIGRAMS = 1 << 16
_HOT_MIN_COUNT_PER_BLOCK = 16


@dataclass(frozen=True)
class NgramModel:
    """A model in a shared ``folder``, trained on ``n_tokens`` tokens, ``n_words`` of them distinct.

    ``spread_pairs`` stores the hot bigrams as three parallel lists: hashes in ascending order,
    counts and follower counts.
    """

    folder: str
    order: int
    discount: float
    add_k: float
    n_tokens: int
    n_words: int
    vocabulary_buckets: int
    shards: int
    spread_pairs: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        metadata = json.loads(Folder(spark, folder).read_text("model.json"))
        return cls(**metadata | {"folder": Folder(spark, folder).full_path()})

    def shard_of(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return the shard id for each n-gram of word ids."""
        keys = _hash_bigram(*ngrams[:2])
        hot_idx, _ = self.find_spread(keys)
        keys[hot_idx] = _hash_bigram(keys[hot_idx], ngrams[2][hot_idx])
        return ((keys.view(np.uint64) >> 32) * self.shards >> 32).view(np.int64)

    def find_spread(self, bigram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of hot bigrams, and their hashes, counts and follower counts."""
        hot_bigrams = np.array(self.spread_pairs, np.int64)
        hot_idx, positions = find_sorted(hot_bigrams[0], bigram_hashes)
        return hot_idx, hot_bigrams[:, positions]


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.8,
    add_k: float = 0.1,
    shard_tokens: int = 1 << 20,
) -> NgramModel:
    """Count all n-grams in the ``text`` column and write the model to a new shared ``folder``.

    A null or empty text contributes only an end-of-text token, and rows are not deduplicated.
    ``shard_tokens`` controls task size and doesn't affect scores. The metadata file is written last,
    so a folder without it does not contain a valid model.
    """
    if order < 3 or not 0 < discount < 1 or add_k <= 0:
        raise ValueError(
            "Expected an order of 3 or more, a discount in (0, 1) and add_k above 0"
        )
    spark = docs.sparkSession
    ship_library(spark)
    Folder(spark, f"{folder}/tries").create()
    folder = Folder(spark, folder).full_path()

    with working_folder(spark) as work_dir:
        with working_folder(spark) as tmp_dir:
            hashed_blocks = build_hashed_blocks(docs, tmp_dir)
            vocabulary, n_tokens, n_words = build_vocabulary(
                hashed_blocks, shard_tokens, work_dir
            )
            blocks = assign_word_ids(hashed_blocks, vocabulary, work_dir).drop(
                "doc_ids"
            )
        hot_bigrams = _count_hot_bigrams(blocks, shard_tokens // 4)
        model = NgramModel(
            *(folder, order, discount, add_k, n_tokens, n_words, vocabulary.buckets),
            shards=choose_num_partitions(spark, n_tokens, shard_tokens),
            spread_pairs=[
                list(hot_bigrams),
                list(hot_bigrams.values()),
                [0] * len(hot_bigrams),
            ],
        )
        counts = _shuffle_ngrams(blocks, model, counted=True)
        vocab_router = ShuffleRouter(vocabulary.buckets)
        shards = counts.applyInArrow(
            lambda cells: _build_shard(cells, model, vocab_router), _SHARD_SCHEMA
        )
        shards = materialize(shards, work_dir)

        materialize_at(shards.select("bucket", "file"), f"{folder}/shards")
        followers = vocab_router.deliver(shards.select(inline("by_word")))
        materialize_at(
            with_follower_counts(vocabulary, followers), f"{folder}/vocabulary"
        )
        followers_by_bigram = shards.select(explode("by_pair")).groupBy("key")
        follower_totals = dict(followers_by_bigram.sum("value").collect())

    model = replace(
        model,
        spread_pairs=[
            *model.spread_pairs[:2],
            [follower_totals[key] for key in hot_bigrams],
        ],
    )
    Folder(spark, folder).add_text("model.json", json.dumps(asdict(model)))
    return model


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the log10 probability of ``text``, for each input row.

    ``base_score`` is the unigram-only score, and ``n_known`` is how many of the ``n_tokens`` were
    seen in training. A null or empty text is scored as a single end-of-text token. A model trained
    on an empty corpus scores every document 0.
    """
    spark = docs.sparkSession
    ship_library(spark)
    words = spark.read.parquet(f"{model.folder}/vocabulary")
    shards = spark.read.parquet(f"{model.folder}/shards")
    with working_folder(spark) as work_dir:
        with working_folder(spark) as tmp_dir:
            vocabulary = Vocabulary(words, model.vocabulary_buckets)
            blocks = assign_word_ids(
                build_hashed_blocks(docs, tmp_dir), vocabulary, work_dir
            )
        requests = _shuffle_ngrams(blocks, model, counted=False).cogroup(
            shards.groupBy("bucket")
        )
        router = ShuffleRouter(blocks.count())
        responses = requests.applyInArrow(
            lambda cells, shard: _look_up_ngrams(cells, shard, model, router),
            CELL_SCHEMA,
        )
        cogrouped = blocks.groupBy("block").cogroup(
            router.deliver(materialize(responses, work_dir))
        )
        return materialize(
            cogrouped.applyInArrow(
                lambda block, cells: _score_block(block, cells, model), _SCORE_SCHEMA
            )
        )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model with a 10% holdout, then score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 10) == 0
    with working_folder(spark) as model_dir:
        model = train_language_model(docs.filter(~held_out), model_dir)
        scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _hash_bigram(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(first).view(np.int64) + second).view(np.int64)


def _extract_ngrams(block: Block, order: int) -> list[np.ndarray]:
    """Return the n-gram starting one position before each token, padded with end-of-text tokens."""
    positions = concat_ranges(
        sizes_to_offsets(block.lengths + order)[:-1], block.lengths
    )
    padded = np.full(positions[-1] + order + 1, block.tokens[-1])
    padded[positions + 1] = block.tokens
    return [padded[shift:][positions] for shift in range(order)]


def _count_hot_bigrams(blocks: DataFrame, min_count: int) -> dict[int, int]:
    """Return exact counts, keyed by hash, of bigrams whose estimated count reaches ``min_count``."""

    def count_bigrams(
        selector: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        def count_per_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(Block.from_row, iter_rows(batches)):
                keys, counts = run_length_encode(
                    np.sort(np.roll(block.tokens, 1) << 32 | block.tokens)
                )
                hashes = _hash_bigram(
                    block.ids[keys >> 32], block.ids[keys & 0xFFFFFFFF]
                )
                selected = selector(hashes, counts)
                yield pa.record_batch(
                    {"pair": hashes[selected], "count": counts[selected]}
                )

        partial_counts = blocks.mapInArrow(count_per_block, "pair long, count long")
        return partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))

    candidates = count_bigrams(lambda _, counts: counts >= _HOT_MIN_COUNT_PER_BLOCK)
    candidates = candidates.filter(col("count") >= min_count).orderBy(
        desc("count"), "pair"
    )
    hot_hashes = np.sort(
        [row.pair for row in candidates.limit(_MAX_HOT_BIGRAMS).collect()]
    )
    if not len(hot_hashes):
        return {}
    return dict(
        sorted(
            count_bigrams(
                lambda hashes, _: find_sorted(hot_hashes, hashes)[0]
            ).collect()
        )
    )


def _assign_ngram_shards(
    block: Block, model: NgramModel
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by shard, their shard ids, and each token's n-gram index."""
    ngrams = _extract_ngrams(block, model.order)
    unique_idx, inverse_idx = distinct_rows(ngrams)
    shard_ids = model.shard_of([block.ids[words[unique_idx]] for words in ngrams])
    sort_order = stable_argsort(shard_ids)
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = np.arange(len(sort_order))
    return (
        [words[unique_idx[sort_order]] for words in ngrams],
        shard_ids[sort_order],
        ranks[inverse_idx],
    )


def _shuffle_ngrams(blocks: DataFrame, model: NgramModel, counted: bool) -> GroupedData:
    """Shuffle each block's distinct n-grams to their shards.

    If ``counted``, each n-gram carries its count and its first word's count. Otherwise it is a
    lookup request and carries a reply address.
    """
    router = ShuffleRouter(model.shards)

    def route_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block = Block.from_row(row)
            ngrams, shard_ids, token_to_ngram = _assign_ngram_shards(block, model)
            if counted:
                payload = np.bincount(token_to_ngram), block.counts[ngrams[0]]
            else:
                payload = build_reply_address(row["block"], len(shard_ids))
            yield from router.cells(
                shard_ids, *[block.ids[words] for words in ngrams], *payload
            ).to_batches()

    return router.deliver(blocks.drop("doc_ids").mapInArrow(route_ngrams, CELL_SCHEMA))


def _build_shard(
    cells: pa.Table, model: NgramModel, vocab_router: ShuffleRouter
) -> pa.Table:
    """Write a shard's trie and return partial follower counts for contexts that span shards."""
    *ngrams, counts, word_counts = entries(cells)
    unique_idx, inverse_idx = distinct_rows(ngrams)
    ngrams, counts = [words[unique_idx] for words in ngrams], np.bincount(
        inverse_idx, counts
    )
    starts = find_prefix_starts(ngrams)
    arrays = encode_levels(ngrams, starts)

    bigram_hashes = _hash_bigram(ngrams[0][starts[1]], ngrams[1][starts[1]])
    hot_idx, (hot_hashes, hot_counts, _) = model.find_spread(bigram_hashes)
    context_counts = word_counts[unique_idx[starts[0]]]
    followers = []
    for level in range(1, model.order):
        followers.append(
            np.diff(build_child_pointers(starts[level - 1], starts[level]))
        )
        node_counts = np.add.reduceat(counts, starts[level])
        arrays[f"share{level}"] = quantise(
            (node_counts - model.discount) / context_counts.repeat(followers[-1])
        )
        if level == 1:
            node_counts[hot_idx] = hot_counts
        else:
            arrays[f"backoff{level}"] = quantise(
                model.discount * followers[-1] / context_counts
            )
        context_counts = node_counts

    word_followers = route_follower_counts(
        ngrams[0][starts[0]], followers[0], vocab_router
    )
    bigram_followers = dict(zip(hot_hashes.tolist(), followers[1][hot_idx].tolist()))
    return pa.table(
        {
            "bucket": cells["bucket"][:1],
            "file": [write_trie(f"{model.folder}/tries", arrays)],
            "by_word": pa.array(
                [word_followers.to_pylist()], pa.list_(pa.struct(word_followers.schema))
            ),
            "by_pair": pa.array([bigram_followers], pa.map_(pa.int64(), pa.int64())),
        }
    )


def _look_up_ngrams(
    cells: pa.Table, shard: pa.Table, model: NgramModel, router: ShuffleRouter
) -> pa.Table:
    """Return the discounted probability codes, then back-off codes, of each n-gram's prefixes."""
    if not len(cells):
        return cells
    *ngrams, block_ids, positions = entries(cells)
    unique_idx, inverse_idx = distinct_rows(ngrams)
    lookups = [
        (f"share{level}", level, CODE_OF_ZERO) for level in range(1, model.order)
    ]
    lookups += [
        (f"backoff{level}", level - 1, CODE_OF_ONE) for level in range(2, model.order)
    ]
    if len(shard):
        with open_trie(f"{model.folder}/tries/{shard['file'][0].as_py()}") as trie:
            nodes = trie.find([words[unique_idx] for words in ngrams])
            codes = [
                trie.codes(name, nodes[level], default)[inverse_idx]
                for name, level, default in lookups
            ]
    else:
        codes = [np.full(len(inverse_idx), default) for *_, default in lookups]
    return router.cells(block_ids, positions, *codes)


def _score_block(block_table: pa.Table, cells: pa.Table, model: NgramModel) -> pa.Table:
    block = Block.from_row(block_table.drop_columns("doc_ids").to_pylist()[0])
    (first, second, *_), _, token_to_ngram = _assign_ngram_shards(block, model)
    codes = unpack_ordered_responses(cells)
    prob_codes = codes[: model.order - 1]
    backoff_codes = codes[model.order - 1 :]

    # Use global counts for contexts that span shards: the hot bigrams and all unigrams.
    bigram_hashes = _hash_bigram(block.ids[first], block.ids[second])
    hot_idx, (_, hot_counts, hot_followers) = model.find_spread(bigram_hashes)
    prob_codes[0][hot_idx] = quantise(
        (hot_counts - model.discount) / block.counts[first[hot_idx]]
    )
    backoff_codes[0][hot_idx] = quantise(model.discount * hot_followers / hot_counts)
    in_vocab = block.counts > 0
    backoff_weights = np.where(
        in_vocab, model.discount * block.followers / np.maximum(block.counts, 1), 1
    )
    backoff_codes.insert(0, quantise(backoff_weights)[first])

    smoothed_total = model.n_tokens + model.add_k * (model.n_words + 1)
    unigram_probs = ((block.counts + model.add_k) / smoothed_total)[block.tokens]
    probs = unigram_probs.copy()
    positions = concat_ranges(0, block.lengths)
    for lag, (level_probs, level_backoffs) in enumerate(zip(prob_codes, backoff_codes)):
        token_idx = np.flatnonzero(positions >= lag)
        ngram_idx = token_to_ngram[token_idx - lag]
        lower_order_term = VALUE_OF_CODE[level_backoffs[ngram_idx]] * probs[token_idx]
        probs[token_idx] = VALUE_OF_CODE[level_probs[ngram_idx]] + lower_order_term

    doc_starts = sizes_to_offsets(block.lengths)[:-1]
    return pa.table(
        {
            "doc_id": block_table["doc_ids"][0].values,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                in_vocab[block.tokens], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )
