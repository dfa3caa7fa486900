"""Language-model scores of documents under a hierarchical Pitman-Yor model.

Every training word has a restaurant of its own for the words that follow it. All of them share
one parent restaurant, whose new tables stand for words never seen in training. Seating is
sampled by Gibbs: in every round all customers of each dish are seated again at once, by drawing
their number of tables given those of the other dishes. The predictive probabilities average the
samples taken after a burn-in.

How the work is spread (no step holds the vocabulary or the corpus in one place):

1. Each task counts its own (word, context) pairs and sends one packed row per key range.
   A range holds every context of its words, so the parent's customers are counted locally.
   The tables of each context are summed by the range of the context, and every range asks for
   the contexts that it needs before it samples. The pairs are stored once; a round stores only
   the tables that it sampled.
2. Documents are grouped into blocks of about twelve million bytes. A block asks each key range
   once for the distinct pairs it contains and gets plain arrays back in the same order. A fixed
   share of the blocks is scored at a time, so that only their texts and questions are on disk.

A text is its words (see ``words``) and one end token. An empty or NULL text is the end token
alone. Repeated rows are scored one by one. Columns other than the id, text and split are not
read, so their names cannot clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.llm.words import slices, word_hashes
from visitwatch.session import shared_work_dir

_END = np.uint64(0x5851F42D4C957F2D)
_PENDING = 4_000_000
BURN_IN, SAMPLES = 12, 12
STRENGTH = 1.0
# Parts in which the blocks are scored, one after the other.
PARTS = 5
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLACES = "range int, places binary, opened binary"


def _discount(once: float, twice: float) -> float:
    """Share of a count given up to unseen words, from how many counts are one and two."""
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


@dataclass
class Totals:
    """Sums over the whole model; ``customers`` and ``words`` are those of the parent."""
    tokens: float = 0
    once: float = 0
    twice: float = 0
    customers: float = 0
    words: float = 0
    parent_once: float = 0
    parent_twice: float = 0

    @property
    def discount(self) -> float:
        return _discount(self.once, self.twice)

    def share(self, customers: np.ndarray) -> np.ndarray:
        """Probability in the parent restaurant of words with so many customers there."""
        discount = _discount(self.parent_once, self.parent_twice)
        new = STRENGTH + discount * self.words
        return np.where(customers > 0, customers - discount, new) / (STRENGTH + self.customers)


_SUMS = ", ".join(f"{name} double" for name in Totals.__dataclass_fields__)
_PAIRS = f"range int, dishes binary, sizes binary, contexts binary, counts binary, {_SUMS}"


def _tokens(table) -> tuple[np.ndarray, np.ndarray]:
    """Every token and the position of the first one of each row. The token before the first one
    of a row is an end token, that of the row above."""
    tokens, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices(table):
        hashes, bounds = word_hashes(part.column("text"))
        rows = np.arange(len(bounds) - 1)
        some = np.full(len(hashes) + len(rows), _END, np.uint64)
        some[np.arange(len(hashes)) + np.repeat(rows, np.diff(bounds))] = hashes
        tokens.append(some)
        lengths.append(np.diff(bounds) + 1)
    lengths = np.concatenate(lengths)
    return np.concatenate(tokens), np.cumsum(lengths) - lengths


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable ascending order of unsigned keys. Sorting their leading bits together with their
    positions takes a fraction of the time of an argsort, and nearly always tells them apart."""
    if not len(keys):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    lead = keys << np.uint64(64 - max(int(keys.max()).bit_length(), 1))
    lead = (lead & ~low) | np.arange(len(keys), dtype=np.uint64)
    lead.sort()
    order = (lead & low).astype(np.int64)
    ordered = keys[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(keys, kind="stable")


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the position of each key among them."""
    order = _order(keys)
    ordered = keys[order]
    first = _first(ordered)
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.repeat(np.arange(len(first), dtype=np.uint64), _sizes(first, len(keys)))
    return ordered[first], ranks


def _sizes(first: np.ndarray, length: int) -> np.ndarray:
    return np.diff(np.append(first, length))


def _first(*keys: np.ndarray) -> np.ndarray:
    """First position of each distinct key among sorted ones."""
    changes = np.zeros(max(len(keys[0]) - 1, 0), bool)
    for key in keys:
        changes |= key[1:] != key[:-1]
    return np.flatnonzero(np.concatenate(([True], changes))) if len(keys[0]) else \
        np.zeros(0, np.int64)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def _sum_pairs(word: np.ndarray, context: np.ndarray, count: np.ndarray) -> tuple:
    contexts, place = _ranks(context)
    pair = _ranks(word)[1] * np.uint64(len(contexts)) + place
    order = _order(pair)
    first = _first(pair[order])
    return word[order[first]], context[order[first]], _sums(count[order], first)


def _count(tables: Iterator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (word, context) pairs in order and their counts, holding little more than them."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    pending = 0
    for table in tables:
        word, _ = _tokens(table)
        parts.append((word, np.append(_END, word[:-1])[:len(word)], np.ones(len(word), np.int64)))
        pending += len(word)
        if pending > _PENDING + len(parts[0][0]):
            parts, pending = [_sum_pairs(*map(np.concatenate, zip(*parts, strict=True)))], 0
    return _sum_pairs(*map(np.concatenate, zip(*parts, strict=True)))


def _by_range(key: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """Split sorted keys into equal ranges of hash values: number and place of each range."""
    owner = ((key >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    edges = np.searchsorted(owner, np.arange(ranges + 1))
    for some in np.flatnonzero(np.diff(edges)):
        yield int(some), slice(edges[some], edges[some + 1])


def _pack(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        np.ascontiguousarray(values), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd") if size else b"", kind)


def _values(column, kind: type) -> np.ndarray:
    """All values packed in a column, in row order."""
    return np.concatenate([np.zeros(0, kind), *(
        _unpack(v.as_py(), kind) for v in column if v.is_valid)])


def _rows(rows: list[dict], schema: str) -> pa.Table:
    """Rows in the columns of a Spark schema, NULL where a row does not name a column."""
    kinds = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array([row.get(name) for row in rows], kinds[kind])
                     for name, kind in fields})


def _pack_pairs(word: np.ndarray, context: np.ndarray, count: np.ndarray) -> dict:
    """Sorted pairs with each word named once."""
    first = _first(word)
    return {"dishes": _pack(word[first]), "sizes": _pack(_sizes(first, len(word))),
            "contexts": _pack(context), "counts": _pack(count)}


def _unpack_pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word = np.repeat(_unpack(row["dishes"], np.uint64), _unpack(row["sizes"], np.int64))
    return word, _unpack(row["contexts"], np.uint64), _unpack(row["counts"], np.int64)


def _find(asked: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values of the asked keys, 0 for those not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype)
    order = _order(asked)
    asked = asked[order]
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    found = np.empty(len(asked), values.dtype)
    found[order] = np.where(keys[at] == asked, values[at], 0)
    return found


def _pair_key(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return word * np.uint64(0x9E3779B97F4A7C15) + context


def _stored(table: DataFrame) -> DataFrame:
    """``table`` from the checkpoint folder, without the shuffle files that led to it."""
    conf = table.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        return table.select("*").checkpoint()
    finally:
        conf.set(_CLEAN_UP, before)


def _sums_of(word: np.ndarray, count: np.ndarray, tables: np.ndarray) -> dict[str, float]:
    """The part of one key range in ``Totals``."""
    parent = _sums(tables, _first(word))
    sums = (count.sum(), (count == 1).sum(), (count == 2).sum(), parent.sum(), len(parent),
            (parent < 1.5).sum(), ((parent >= 1.5) & (parent < 2.5)).sum())
    return dict(zip(Totals.__dataclass_fields__, map(float, sums), strict=True))


def _totals(parts: DataFrame) -> Totals:
    return Totals(*parts.agg(*(F.coalesce(F.sum(name), F.lit(0.0))
                               for name in Totals.__dataclass_fields__)).first())


def _pair_counts(docs: DataFrame, ranges: int) -> DataFrame:
    """One row per key range: the sorted distinct pairs of the training texts and their counts,
    with the totals of a model that has one table for each pair."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _count(s for b in batches for s in slices(b))
        for owner, some in _by_range(pairs[0], ranges):
            yield from _rows([{"range": owner, **_pack_pairs(*(x[some] for x in pairs))}],
                             _PAIRS).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        parts = [_unpack_pairs(row) for row in table.to_pylist()]
        word, context, count = _sum_pairs(*map(np.concatenate, zip(*parts, strict=True)))
        return _rows([{"range": table["range"][0].as_py(), **_pack_pairs(word, context, count),
                       **_sums_of(word, count, np.ones(len(word)))}], _PAIRS)

    return docs.select("text").mapInArrow(local, _PAIRS).groupBy("range").applyInArrow(merge, _PAIRS)


def _add(context: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts in order and the sum of their tables."""
    order = _order(context)
    context = context[order]
    first = _first(context)
    return context[first], _sums(tables[order], first)


def _places(context: np.ndarray, tables: np.ndarray, ranges: int) -> list[dict]:
    """Tables of each context, one row per key range of contexts."""
    context, opened = _add(context, tables)
    return [{"range": owner, "places": _pack(context[some]), "opened": _pack(opened[some])}
            for owner, some in _by_range(context, ranges)]


def _known_places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _add(_values(table["places"], np.uint64), _values(table["opened"], np.float64))


def _first_tables(model: DataFrame, ranges: int) -> DataFrame:
    """Tables of every context when each pair has one, one row per key range of contexts."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contexts in batch["contexts"]:
                context = _unpack(contexts.as_py(), np.uint64)
                yield from _rows(_places(context, np.ones(len(context)), ranges),
                                 _PLACES).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        places, opened = _known_places(table)
        return _rows([{"range": table["range"][0].as_py(), "places": _pack(places),
                       "opened": _pack(opened)}], _PLACES)

    return (model.select("contexts").mapInArrow(local, _PLACES)
            .groupBy("range").applyInArrow(merge, _PLACES))


class Seating:
    """Draws the number of tables at which the customers of a dish sit.

    With ``n`` customers and odds ``a`` of a new table, ``t`` tables have a probability
    proportional to ``S(n, t) a^t``, where ``S`` are the Stirling numbers generalised by the
    discount. One table and a binomial number of others, whose chance varies by a beta
    distribution where needed, are drawn with the mean and variance of that distribution. Both
    moments are exact up to ``EXACT`` customers, come from a saddle point of the generating
    function above, and are interpolated between the points of a grid.
    """
    EXACT, STEP, LEAST = 64, 0.1, -18.0

    def __init__(self, discount: float, most: int, odds: float) -> None:
        self.discount = discount
        logs = self.LEAST + self.STEP * np.arange(
            int((max(math.log(odds), 0) - self.LEAST) / self.STEP) + 3)
        more = max(math.ceil(math.log(max(most / self.EXACT, 1)) / self.STEP), 0) + 1
        above = self.EXACT * np.exp(self.STEP * np.arange(1, more + 1))
        self.customers = np.log(np.concatenate((np.arange(2, self.EXACT + 1), above)))
        added, spread = [], []
        row = np.array([1.0])
        for n in range(1, self.EXACT):
            tables = np.arange(1, n + 1)
            row = np.append(row * (n - discount * tables), 0) + np.append(0, row)
            weight = np.log(row) + np.outer(logs, np.arange(n + 1))
            weight = np.exp(weight - weight.max(axis=1, keepdims=True))
            weight /= weight.sum(axis=1, keepdims=True)
            mean = weight @ np.arange(n + 1)
            added.append(mean)
            spread.append(weight @ np.arange(n + 1) ** 2 - mean ** 2)
        for n in above:
            mean = np.gradient(self._log_sum(discount, n, np.exp(logs)), self.STEP, edge_order=2)
            added.append(mean)
            spread.append(np.gradient(mean, self.STEP, edge_order=2))
        added, spread = np.maximum(added, 1e-12), np.array(spread)
        self.added = np.log(added)
        self.spread = spread / added

    @staticmethod
    def _log_sum(discount: float, n: float, odds: np.ndarray) -> np.ndarray:
        """``log sum S(n, t) a^(t - 1)`` up to a constant, by the saddle point ``1 - y``."""
        low, high = np.full(len(odds), -80.0), np.full(len(odds), -1e-12)
        for _ in range(60):
            middle = (low + high) / 2
            y = np.exp(middle)
            over = (1 - y) * (odds * y ** (discount - 1) + (1 - discount) / y) > n - 1
            low, high = np.where(over, middle, low), np.where(over, high, middle)
        y = np.exp((low + high) / 2)
        x = 1 - y
        bend = n - 1 + x * x * (1 - discount) * (odds * y ** (discount - 2) + y ** -2)
        return (odds * (1 - y ** discount) / discount - (1 - discount) * np.log(y)
                - (n - 1) * np.log1p(-y) - np.log(bend) / 2)

    def draw(self, customers: np.ndarray, odds: np.ndarray,
             rng: np.random.Generator) -> np.ndarray:
        # Two customers, the most frequent case, need no moments.
        out = 1 + (rng.random(len(odds)) * (odds + 1 - self.discount) < odds)
        more = np.flatnonzero(customers > 2)
        out[more] = self._draw_more(customers[more], odds[more], rng)
        return out

    def _draw_more(self, customers: np.ndarray, odds: np.ndarray,
                   rng: np.random.Generator) -> np.ndarray:
        size = np.log(customers)
        i = np.clip(np.searchsorted(self.customers, size, "right") - 1, 0, len(self.customers) - 2)
        right = np.clip((size - self.customers[i]) / (self.customers[i + 1] - self.customers[i]), 0, 1)
        at = np.clip((np.log(odds) - self.LEAST) / self.STEP, 0, self.added.shape[1] - 1.001)
        j = at.astype(np.int64)
        up = at - j

        def between(grid: np.ndarray) -> np.ndarray:
            return ((1 - right) * ((1 - up) * grid[i, j] + up * grid[i, j + 1])
                    + right * ((1 - up) * grid[i + 1, j] + up * grid[i + 1, j + 1]))

        most = customers - 1
        mean = np.minimum(np.exp(between(self.added)), most * (1 - 1e-9))
        spread = np.maximum(between(self.spread), 1e-9)
        events = np.clip(np.rint(mean / np.maximum(1 - spread, 1e-9)), np.ceil(mean), most)
        chance = mean / events
        # Share of the variance that no binomial of at most ``most`` events has.
        wider = (spread / (1 - mean / most) - 1) / (most - 1)
        wide = np.flatnonzero((events == most) & (wider > 1e-9))
        weight = 1 / np.minimum(wider[wide], 0.99) - 1
        chance[wide] = rng.beta(chance[wide] * weight, (1 - chance[wide]) * weight)
        return 1 + rng.binomial(events.astype(np.int64), chance)


def sample_tables(word: np.ndarray, count: np.ndarray, opened: np.ndarray, totals: Totals,
                  seed: int) -> np.ndarray:
    """Average number of tables of each (word, context) pair over the Gibbs samples.

    ``opened`` has the number of tables in the context of every pair seen more than once; a pair
    seen once always has one table.
    """
    rng = np.random.default_rng(seed)
    first = _first(word)
    tables = np.ones(len(word))
    free = np.flatnonzero(count > 1)
    if not len(free):
        return tables
    dish = np.searchsorted(first, free, "right") - 1
    guests = count[free]
    opening = STRENGTH + totals.discount * opened
    seating = Seating(totals.discount, int(guests.max()), float(opening.max()))
    mean = np.zeros(len(free))
    for step in range(BURN_IN + SAMPLES):
        odds = opening * totals.share(_sums(tables, first))[dish]
        tables[free] = seating.draw(guests, odds, rng)
        if step >= BURN_IN:
            mean += tables[free]
    tables[free] = mean / SAMPLES
    return tables


def _sampled(model: DataFrame, places: DataFrame, totals: Totals, ranges: int) -> DataFrame:
    """Newly sampled tables, given the present number of tables per context in ``places``.

    Each key range returns a row with the ``tables`` of its pairs seen more than once and its part
    of the totals, and rows in the form of ``places`` with the tables beyond one for each pair.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                context = _unpack(row["contexts"], np.uint64)
                key = _ranks(context[_unpack(row["counts"], np.int64) > 1])[0]
                yield from _rows([{"range": owner, "asker": row["range"], "asked": _pack(key[some])}
                                  for owner, some in _by_range(key, ranges)],
                                 "range int, asker int, asked binary").to_batches()

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        places, opened = _known_places(known)
        return _rows([{"asker": row["asker"], "part": row["range"], "opened": _pack(
            _find(_unpack(row["asked"], np.uint64), places, opened))} for row in asked.to_pylist()],
            "asker int, part int, opened binary")

    def seat(pairs: pa.Table, answers: pa.Table) -> pa.Table:
        row = pairs.to_pylist()[0]
        word, context, count = _unpack_pairs(row)
        free = count > 1
        opened = _values(answers.sort_by("part")["opened"], np.float64)
        opened = opened[_ranks(context[free])[1].astype(np.int64)]
        tables = sample_tables(word, count, opened, totals, row["range"]).astype(np.float32)
        sums = _sums_of(word, count, tables.astype(float))
        return _rows([{"range": row["range"], "tables": _pack(tables[free]), **sums},
                      *_places(context[free], tables[free].astype(float) - 1, ranges)], sampled)

    sampled = f"{_PLACES}, tables binary, {_SUMS}"
    answers = (model.select("range", "contexts", "counts")
               .mapInArrow(ask, "range int, asker int, asked binary").groupBy("range")
               .cogroup(places.groupBy("range"))
               .applyInArrow(answer, "asker int, part int, opened binary"))
    return (model.groupBy("range").cogroup(answers.groupBy("asker")).applyInArrow(seat, sampled))


def _score(kept: np.ndarray, seen: np.ndarray, opened: np.ndarray, share: np.ndarray,
           totals: Totals) -> np.ndarray:
    """log10 probability of tokens: ``kept`` is the discounted count of the pair, ``seen`` and
    ``opened`` are the customers and tables of its context, ``share`` is the word's in the parent."""
    return np.log10((kept + (STRENGTH + totals.discount * opened) * share) / (STRENGTH + seen))


def language_model_scores(docs: DataFrame, held_out: str = "held_out",
                          block_bytes: int = 12_000_000) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text`` and the boolean column ``held_out``).

    The model learns from the rows that are not held out. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    unigram) and ``score``, both log10 probabilities of the whole text. Both models treat all
    unseen words as one event. Without training rows every word is new and scores the same.
    The scores are computed when this is called and read from the checkpoint folder afterwards.
    """
    shared_work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text",
                       F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = math.ceil((size + 1) / block_bytes)
    ranges = 8 * math.ceil(math.sqrt(blocks))
    model = _stored(_pair_counts(docs.where(~F.col("held_out")), ranges))
    totals = _totals(model)
    start = places = _stored(_first_tables(model, ranges))
    for _ in range(2):
        sampled = _stored(_sampled(model, places, totals, ranges))
        totals = _totals(sampled)
        places = start.unionByName(sampled.select("range", "places", "opened"))
    names = list(Totals.__dataclass_fields__)
    model = (model.drop(*names).unionByName(start, allowMissingColumns=True)
             .unionByName(sampled.drop(*names), allowMissingColumns=True))

    def ask(table: pa.Table) -> pa.Table:
        pairs = _count(iter([table]))
        return _rows([{"range": owner, "block": table["block"][0].as_py(),
                       **_pack_pairs(*(x[some] for x in pairs))}
                      for owner, some in _by_range(pairs[0], ranges)], questions)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        words, sizes = _values(known["dishes"], np.uint64), _values(known["sizes"], np.int64)
        count = _values(known["counts"], np.int64)
        tables = np.ones(len(count), np.float32)
        tables[count > 1] = _values(known["tables"], np.float32)
        first = np.cumsum(sizes) - sizes
        seen, customers = _sums(count, first), _sums(tables.astype(float), first)
        pair = _pair_key(np.repeat(words, sizes), _values(known["contexts"], np.uint64))
        order = _order(pair)
        pair, kept = pair[order], (count - totals.discount * tables)[order].astype(np.float32)
        places, opened = _known_places(known)
        out = []
        for row in asked.to_pylist():
            word, context, _ = _unpack_pairs(row)
            some = _unpack(row["dishes"], np.uint64)
            out.append({"block": row["block"], "range": row["range"],
                        "kept": _pack(_find(_pair_key(word, context), pair, kept)),
                        "seen": _pack(_find(some, words, seen)),
                        "customers": _pack(_find(some, words, customers)),
                        "opened": _pack(_find(some, places, opened))})
        return _rows(out, replies)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        tokens, starts = _tokens(texts)
        words, at = _ranks(tokens)
        before = np.append(at[-1:], at[:-1])
        pair = at * np.uint64(len(words)) + before
        order = _order(pair)
        first = _first(pair[order])
        word, place = at[order[first]].astype(np.int64), before[order[first]].astype(np.int64)
        seen, opened = _values(answers["seen"], np.int64), _values(answers["opened"], np.float64)
        share = totals.share(_values(answers["customers"], np.float64))
        base = np.log10((seen + 1) / (totals.tokens + totals.words + 1))
        logs = np.empty(len(tokens))
        logs[order] = np.repeat(
            _score(_values(answers["kept"], np.float32).astype(float), seen[place], opened[place],
                   share[word], totals), _sizes(first, len(tokens)))
        at = at.astype(np.int64)
        n = _sizes(starts, len(tokens))
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"],
                         "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array(_sums((seen[at] > 0).astype(np.int64), starts)),
                         "train_tokens": pa.array(np.full(len(n), int(totals.tokens))),
                         "base_score": pa.array(_sums(base[at], starts)),
                         "score": pa.array(_sums(logs, starts))})

    questions = ("range int, block int, dishes binary, sizes binary, contexts binary, "
                 "counts binary")
    replies = "block int, range int, kept binary, seen binary, customers binary, opened binary"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    scores = []
    for part in range(min(PARTS, blocks)):
        texts = docs.where(F.col("block") % PARTS == part).groupBy("block")
        answers = (texts.applyInArrow(ask, questions).groupBy("range")
                   .cogroup(model.groupBy("range")).applyInArrow(answer, replies))
        scores.append(_stored(texts.cogroup(answers.groupBy("block")).applyInArrow(
            score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                   "train_tokens long, base_score double, score double")))
    return reduce(DataFrame.unionAll, scores)
