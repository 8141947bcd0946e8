"""Log-probabilities of texts under a hierarchical Pitman-Yor language model.

Every word has a restaurant that seats what followed it, and all these
restaurants order from one parent, which knows in how many contexts each word
occurs. How the customers of a restaurant share tables is sampled by Gibbs in
several chains, and the mean numbers of tables give the probabilities.

A token's probability is that of the parent times the context's weight for new
tables, unless the pair of words was seen: then it is greater by a factor. So a
text's score is a sum of one value for each token and one for each seen pair.
The most frequent words and pairs travel to the tasks; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import id_bucket, keep, read_table, ship_package

LOCAL_WORDS = 1 << 17
LOCAL_PAIRS = 1 << 19
DISCOUNT = 0.75
STRENGTH = 1.0
CHAINS = 4
SWEEPS = 20
EXACT_CUSTOMERS = 200
WORD_CACHE = 500_000
PARTIES_PER_TASK = 500_000
PAIR_FACTOR = np.int64(0x1E3779B97F4A7C15)  # odd, so that pairs of hashes spread over all keys
END = b"\n"  # no word holds white space


def _word_hash(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], "<u8").view("<i8")


def _pair_key(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return before * PAIR_FACTOR + words  # wraps around


def _tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end."""
    return [*text.encode().lower().split(), END]


def _places(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted array ``known``; -1 where it doesn't."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


@dataclass
class _Tokens:
    """The tokens of several texts in a row; ``bounds`` are the places where texts begin and end."""

    bounds: np.ndarray
    before: np.ndarray
    hashes: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum for each text; none is without tokens, as each has an end."""
        return np.add.reduceat(values, self.bounds[:-1]) if len(values) else values

    def lists(self, values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
        """The chosen values of each text."""
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(chosen)][self.bounds], pa.int32()), pa.array(values[chosen]))


class _Hashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = int(_word_hash([word])[0])
        return self[word]

    def read(self, texts: list[str]) -> _Tokens:
        if len(self) > WORD_CACHE:
            self.clear()
        found, ends = [], []
        for text in texts:
            found += map(self.__getitem__, _tokens(text))
            ends.append(len(found))
        hashes = np.array(found, np.int64)
        # a text starts after the end of the one before
        return _Tokens(np.r_[0, np.array(ends, np.int64)], np.r_[self[END], hashes[:-1]] if found else hashes, hashes)


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each word follows each in column ``text``: before, word (64-bit hashes) and n. A text starts after an end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            tokens = known.read(batch.column(0).to_pylist())
            _, at, n = np.unique(_pair_key(tokens.before, tokens.hashes), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(tokens.before[at]), pa.array(tokens.hashes[at]), pa.array(n)],
                                  names=["before", "word", "n"])

    return (texts.select("text").mapInArrow(count, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def _log_arrangements() -> np.ndarray:
    """log of the weight of all ways to seat c customers at t tables, by c and t."""
    out = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    out[0, 0] = 0
    tables = np.arange(1, EXACT_CUSTOMERS + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        for c in range(EXACT_CUSTOMERS):
            join = np.log(np.maximum(c - DISCOUNT * tables, 0)) + out[c, 1:]
            out[c + 1, 1:] = np.logaddexp(out[c, :-1], np.where(np.isnan(join), -np.inf, join))
    return out


def _seat(customers: np.ndarray, fresh: np.ndarray, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the tables of each party, given the weight ``fresh`` of a new table for its dish.

    The draw is exact up to ``EXACT_CUSTOMERS``; for larger parties the number
    of further tables is Poisson, which is its limit. Parties in order of size
    take the least time.
    """
    out, large = np.ones(len(customers), np.int64), customers > EXACT_CUSTOMERS
    out[large] += rng.poisson(fresh[large] / DISCOUNT)
    small = np.flatnonzero(~large)
    for i in range(0, len(small), 5_000):
        at = small[i:i + 5_000]
        steps = np.arange(1, customers[at].max() + 1)
        odds = weights[customers[at], 1:len(steps) + 1] + np.log(fresh[at])[:, None] * steps
        out[at] = 1 + np.argmax(odds + rng.gumbel(size=odds.shape), axis=1)
    return np.minimum(out, customers)


def mean_tables(context: np.ndarray, customers: np.ndarray, parent: np.ndarray, seed: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Mean number of tables of each party over the second halves of several Gibbs chains.

    Party i has ``customers[i]`` in restaurant ``context[i]``, whose dish the
    parent serves with probability ``parent[i]``. One customer has one table.
    """
    rng, weights, size = np.random.default_rng(seed), _log_arrangements(), int(context.max(initial=-1)) + 1
    parties = np.flatnonzero(customers > 1)
    parties = parties[np.argsort(customers[parties], kind="stable")]
    alone = np.bincount(context[customers == 1], minlength=size)
    where, guests, dish, total = context[parties], customers[parties], parent[parties], np.zeros(len(parties))
    for _ in range(CHAINS):
        tables = np.ones(len(parties), np.int64)
        for sweep in range(sweeps):
            open_tables = alone + np.bincount(where, tables, size)
            tables = _seat(guests, (STRENGTH + DISCOUNT * open_tables[where]) * dish, weights, rng)
            if sweep >= sweeps // 2:
                total += tables
    out = np.ones(len(customers))
    out[parties] = total / (CHAINS * (sweeps - sweeps // 2))
    return out


def _parent(contexts, all_contexts: int, words: int, size: int):
    """The parent's probability of a word with that many contexts, of ``size`` words of which ``words`` were seen."""
    return (contexts - DISCOUNT * (contexts > 0) + (STRENGTH + DISCOUNT * words) / size) / (STRENGTH + all_contexts)


def sample_predictive(counts: np.ndarray, seed: int, sweeps: int = SWEEPS) -> np.ndarray:
    """All probabilities for a vocabulary small enough for a matrix; ``counts[u, w]`` is how often w followed u."""
    context, word = np.nonzero(counts)
    contexts = (counts > 0).sum(0)
    parent = _parent(contexts, contexts.sum(), (contexts > 0).sum(), len(counts))
    tables = np.zeros(counts.shape)
    tables[context, word] = mean_tables(context, counts[context, word], parent[word], seed, sweeps)
    new = (STRENGTH + DISCOUNT * tables.sum(1, keepdims=True)) * parent
    return (counts - DISCOUNT * tables + new) / (STRENGTH + counts.sum(1, keepdims=True))


def pair_gains(pairs: DataFrame, tasks: int) -> DataFrame:
    """Seat the customers of all contexts: columns before, word, n and parent (the parent's probability of the word).

    Returns for each pair its key, its n and the gain (log10 of the factor by which
    the pair is likelier than without having been seen). One row of each context
    has the number of its tables, the others null.
    """
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        before, word, n, parent = (rows[c].to_numpy() for c in ("before", "word", "n", "parent"))
        first = np.r_[True, before[1:] != before[:-1]]
        context = np.cumsum(first) - 1
        tables = mean_tables(context, n, parent, int(before[0] & 0x7FFFFFFF))
        opened = np.bincount(context, tables)[context]
        gain = np.log10(1 + (n - DISCOUNT * tables) / ((STRENGTH + DISCOUNT * opened) * parent))
        out = [_pair_key(before, word), n, gain, pa.array(before, mask=~first), pa.array(opened, mask=~first)]
        yield from pa.table(out, names=["pair", "n", "gain", "context", "tables"]).to_batches(100_000)

    # a task holds whole contexts: of each, the different words that followed it
    return (pairs.select("before", "word", "n", "parent").repartition(tasks, "before").sortWithinPartitions("before", "word")
            .mapInArrow(seat, "pair long, n long, gain double, context long, tables double"))


def _most_frequent(rows: DataFrame, count: str, most: int, key: str, value: str) -> list[np.ndarray]:
    """Key, count and value of the rows with the highest counts, at most ``most``, in order of the key."""
    cut, taken = None, 0
    # one row for each different count
    for size, there in sorted(map(tuple, rows.groupBy(count).agg(F.count("*")).collect()), reverse=True):
        taken += there
        if taken > most:
            break
        cut = size
    table = rows.where(F.col(count) >= F.lit(cut).cast("long")).select(key, count, value).toPandas().sort_values(key)
    return [table[key].to_numpy("int64"), table[count].to_numpy("int64"), table[value].to_numpy("float64")]


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log-probability of every text of ``docs`` under a model of the texts of ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. A text's
    tokens are its words and one end. ``base_score`` is its log10 probability by
    smoothed word frequencies alone, ``score`` that by the model. A null text counts
    as empty, repeated rows are scored each, and without training texts every
    token is unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit("")).alias("text")
    pairs = keep(pair_counts(training.select(text)), "pair-counts")
    counts = keep(pairs.groupBy("word").agg(F.sum("n").alias("c"), F.count("*").alias("contexts")), "word-counts")
    n, all_contexts, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.coalesce(F.sum("contexts"), F.lit(0)), F.count("*")).first()
    # every word in the table has a context
    parent = (F.col("contexts") - DISCOUNT + (STRENGTH + DISCOUNT * v) / (v + 1)) / (STRENGTH + all_contexts)
    tasks = max(spark.sparkContext.defaultParallelism, all_contexts // PARTIES_PER_TASK)
    gains = keep(pair_gains(pairs.join(counts.select("word", parent.alias("parent")), "word"), tasks), "pair-gains")
    # every token comes once as a word and once as the context of the next, the end as that of the first
    opened = gains.where("context IS NOT NULL").select(F.col("context").alias("word"), "tables")
    new_table = (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("c"))
    words = keep(counts.join(opened, "word").select("word", "c", F.log10(parent * new_table).alias("value")), "word-values")
    unknown = float(np.log10(_parent(0, all_contexts, v, v + 1)))
    # LOCAL_WORDS and LOCAL_PAIRS rows at most travel to the tasks
    local_words, often, values = _most_frequent(words, "c", LOCAL_WORDS, "word", "value")
    local_pairs, _, local_gains = _most_frequent(gains, "n", LOCAL_PAIRS, "pair", "gain")
    all_local = len(local_words) == v, len(local_pairs) == all_contexts
    shared = spark.sparkContext.broadcast((local_words, np.r_[often, 0], np.r_[values, unknown], local_pairs, np.r_[local_gains, 0.0]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (words_, often_, values_, pairs_, gains_) = _Hashes(), shared.value
        for batch in batches:
            tokens = known.read(batch.column(1).to_pylist())
            keys = _pair_key(tokens.before, tokens.hashes)
            word, pair = _places(tokens.hashes, words_), _places(keys, pairs_)  # -1 is the last: an unknown word, no gain
            c = often_[word]
            base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
            columns = [batch.column(0), np.diff(tokens.bounds), tokens.sums((c > 0).astype(np.int64)), tokens.sums(base),
                       tokens.sums(values_[word] + gains_[pair])]
            yield pa.record_batch([*map(pa.array, columns), tokens.lists(tokens.hashes, (word < 0) & (not all_local[0])),
                                   tokens.lists(keys, (pair < 0) & (not all_local[1]))],
                                  names=["doc_id", "n_tokens", "n_known", "base_score", "score", "words", "pairs"])

    scored = docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, words array<long>, pairs array<long>")
    scored = keep(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # what no task had at hand counted as unknown so far; each is rare, so no key is hot
    more_words = scored.select("row", F.explode("words").alias("word")).join(words, "word").select(
        "row", F.lit(1).alias("hits"), F.log10((F.col("c") + 0.5) / 0.5).alias("base"), (F.col("value") - unknown).alias("model"))
    more_pairs = scored.select("row", F.explode("pairs").alias("pair")).join(gains.select("pair", "gain"), "pair").select(
        "row", F.lit(0).alias("hits"), F.lit(0.0).alias("base"), F.col("gain").alias("model"))
    more = more_words.unionByName(more_pairs).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("hits", "base", "model")])

    def added(column: str, extra: str) -> Column:
        return (F.col(column) + F.coalesce(extra, F.lit(0))).alias(column)

    return (scored.join(more, "row", "left")
            .select("doc_id", "n_tokens", added("n_known", "hits"), F.lit(n).cast("long").alias("train_tokens"),
                    added("base_score", "base"), added("score", "model")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of the learning (column held_out)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(id_bucket("doc_id", 5) != 1))
    return scored.select("doc_id", (id_bucket("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])
