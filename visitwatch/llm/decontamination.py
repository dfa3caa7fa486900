"""Benchmark decontamination by spaced seeds, in DataFrame operations only.

A seed is the hash of some words of a short span, chosen by a fixed mask; words at the other
positions may differ. Every position of a benchmark item and of a document gives one seed per
mask. Around each hit the item is laid over the document and the words that agree are counted, so
substituted words lower the overlap but do not hide it. Items of up to ``SPAN`` words have masks of
their own length, and documents give seeds only for the lengths that the benchmark has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions of the words that a seed looks at. Each mask ignores others inside its span.
MASKS = ((0, 1, 3, 5), (0, 2, 3, 6))
SPAN = 7
WINDOW, OVERLAP = 20, 0.8
LEAST_WORDS = 8
# Benchmark seeds up to this number (about 300 bytes each) are broadcast; more are shuffled.
BROADCAST_SEEDS = 500_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: lower-case letters and digits, everything else between."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _masks(length: int) -> tuple[tuple[int, ...], ...]:
    """Masks for items of ``length`` words, where ``SPAN + 1`` stands for all longer items.

    Up to four words must all agree. Of five to seven words any one may differ, as each is left
    out by some mask of four words or more.
    """
    if length > SPAN:
        return MASKS
    gap = length - 4
    if gap <= 0:
        return (tuple(range(length)),)
    return tuple(tuple(k for k in range(length) if not i <= k < i + gap)
                 for i in range(0, length, gap))


def _seeds(length: int) -> Column:
    """Seeds of the column ``words`` for items of ``length`` words: for each mask one at every
    word. Those that reach over the end equal no seed of an item."""
    starts = F.sequence(F.lit(0), F.size("words") - 1)
    return F.concat(*(F.transform(starts, _seed_at(f"{length} {number}", mask))
                      for number, mask in enumerate(_masks(length))))


def _seed_at(name: str, mask: tuple[int, ...]):
    return lambda i: F.xxhash64(F.lit(name), *(F.get("words", i + k) for k in mask))


def _start() -> Column:
    """First word of a seed, from its place in the seeds of ``n`` words."""
    return F.pmod(F.col("place"), F.col("n"))


def _items(benchmark: DataFrame) -> DataFrame:
    words = benchmark.select("item_id", _word_hashes(F.col("text")).alias("words"))
    return (words.withColumn("n", F.size("words")).where("n > 0")
            .withColumn("length", F.least("n", F.lit(SPAN + 1))))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """One row per seed of a benchmark item (``item_id``, ``text``), with up to ``WINDOW`` words
    of the item around it and the seed's place among them. Items without words have none."""
    seeds = F.coalesce(*(F.when(F.col("length") == length, _seeds(length))
                         for length in range(1, SPAN + 2)))
    first = F.greatest(F.lit(0), F.least(F.col("start") - (WINDOW - SPAN) // 2,
                                         F.size("words") - WINDOW))
    return (_items(benchmark).select("item_id", "words", "n", F.posexplode(seeds)
                                     .alias("place", "seed"))
            .withColumn("start", _start()).where(F.col("start") <= F.greatest(
                F.lit(0), F.col("n") - SPAN))
            .withColumn("first", first)
            .select("seed", "item_id", (F.col("start") - F.col("first")).alias("item_at"),
                    F.slice("words", F.col("first") + 1, WINDOW).alias("wanted"))
            .distinct())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame,
                           overlap: float = OVERLAP) -> DataFrame:
    """Documents that contain a benchmark passage: ``doc_id``, ``item_id`` and ``overlap``.

    ``overlap`` is the largest share of words that agree between a stretch of the document and
    up to ``WINDOW`` neighbouring words of the item; pairs under the threshold are left out, and
    each pair of ids appears once. NULL and empty texts contain nothing. A NULL id is reported
    as NULL. Other columns are not read.
    """
    lengths = sorted(row[0] for row in _items(benchmark).select("length").distinct().collect())
    seeds = benchmark_seeds(benchmark)
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    words = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    wanted = F.concat(*map(_seeds, lengths)) if lengths else F.array().cast("array<long>")
    spots = (words.where(F.size("words") > 0)
             .select("doc_id", F.size("words").alias("n"), F.posexplode(wanted)
                     .alias("place", "seed")))
    hits = (spots.join(seeds, "seed")
            .select(F.col("doc_id").alias("hit_id"), "item_id", "wanted",
                    (_start() - F.col("item_at")).alias("offset")).distinct())
    agreeing = F.size(F.filter(F.sequence(F.lit(0), F.size("wanted") - 1), lambda k: F.coalesce(
        F.get("words", F.col("offset") + k) == F.get("wanted", k), F.lit(False))))
    return (words.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")))
            .withColumn("overlap", agreeing / F.size("wanted"))
            .where(F.col("overlap") >= overlap)
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP,
                         least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage, all columns kept.

    Items of fewer than ``least_words`` words delete nothing, as ordinary texts contain them too;
    ``contaminated_documents`` reports them.
    """
    telling = benchmark.where(F.size(_word_hashes(F.col("text"))) >= least_words)
    found = (contaminated_documents(docs, telling, overlap)
             .select(F.col("doc_id").alias("_found")).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")
