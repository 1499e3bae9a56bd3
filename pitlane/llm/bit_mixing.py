"""Text likelihood by logistic mixing of bit predictors.

Texts are predicted bit by bit.  One predictor for each context length (1 to 7
bytes) knows how often the next bit was 0 and 1 after that context.  Their
opinions are mixed in the logistic domain by weights that a gate picks from the
bit's position and the longest context known; the weights are learned online over
everything counted, and a last stage corrects the mixed probability by how such
probabilities came out.  The sum of the bits' logarithms is the text's score.

The counts are exact and grow with the texts, so they stay spread over all
machines: grams (a byte and the seven before it) are dealt by their three nearest
context bytes, which puts the counts of all longer contexts beside them.  Only the
counts after one and two bytes, whose number is bounded, are sent to every task.
Each distinct gram is scored once, and its score joined back to the texts.  That
join would write several times the texts' size, so it works through the grams in
``SHARES`` steps: each stores one sum per text and then frees its shuffle files.

For comparison every text also gets a score from the frequencies of its words.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.stored import input_columns, spread, stored
from pitlane.llm.textbytes import Chunk, chunks, mix, words
from pitlane.llm.tiles import units

LENGTHS = (1, 2, 3, 4, 5, 6, 7)     # bytes in the contexts
SHARED = (1, 2)                     # those whose counts every task has
ORDERS = len(LENGTHS)
REACH = max(LENGTHS)
SHARES = 4              # steps (a power of 2) in which grams are joined with their scores
GROUP_BYTES = 1 << 22   # of texts that are worked on together
BINS = 33               # steps of the last stage, over -8 .. 8 in the logistic domain


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def byte_grams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the seven before it, packed in one number, for all texts of
    a chunk and an end mark (0) after each; and the texts' bounds in that list.
    The nearest byte before stands first, the byte itself last.  Zeros stand
    before a text's start."""
    size = np.diff(chunk.bounds)
    bounds = np.append(0, np.cumsum(size + 1))
    marked = np.append(np.zeros(REACH, np.uint8), np.insert(chunk.data, chunk.bounds[1:], 0))
    # eight bytes from each place on, read as one number: the last stands first
    runs = np.ndarray(len(marked) - REACH, "<u8", marked, strides=(1,))
    grams = runs << np.uint64(8) | runs >> np.uint64(56)
    for own in range(REACH):        # so many bytes of the text itself stand before
        at = bounds[:-1][size >= own] + own
        grams[at] &= np.uint64((2**64 - 2**(64 - 8 * own)) | 255)
    return grams, bounds


def _after(grams: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of the contexts, and the byte itself."""
    return grams >> np.uint64(64 - 8 * length) << np.uint64(8) | grams & np.uint64(255)


def _merge(keys: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(back, weights=np.concatenate(numbers), minlength=len(distinct))


class Contexts:
    """How often each byte came after each context of the given lengths."""

    def __init__(self, grams: np.ndarray, times: np.ndarray, lengths: tuple[int, ...]):
        self.tables = {}
        for k in lengths:
            keys, found = _merge([_after(grams, k)], [times])
            self.tables[k] = keys, np.append(0, np.cumsum(found))

    def bits(self, grams: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every bit of each gram's last byte, first bit first: how often it
        was 0 and 1 after the context and the bits before it."""
        own, back = np.unique(_after(grams, length), return_inverse=True)
        for _, zero, one in self.distinct_bits(own, length):
            yield zero[back], one[back]

    def distinct_bits(self, own: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The bits themselves and their counts, for distinct contexts with their byte."""
        keys, below = self.tables[length]
        low = below[np.searchsorted(keys, own & ~np.uint64(255))]
        high = below[np.searchsorted(keys, own | np.uint64(255), side="right")]
        for i in map(np.uint64, range(7, -1, -1)):
            middle = below[np.searchsorted(keys, (own >> i | np.uint64(1)) << i)]
            one = (own >> i & np.uint64(1)).astype(bool)
            yield one, middle - low, high - middle
            low, high = np.where(one, middle, low), np.where(one, high, middle)


@dataclass
class Mixer:
    """Mixing weights by gate, and the last stage's table."""

    weights: np.ndarray             # [8 * (ORDERS + 1), ORDERS]
    outcomes: np.ndarray            # [2, 8, BINS]

    @classmethod
    def fresh(cls) -> Mixer:
        prior = _squash(np.linspace(-8, 8, BINS)) * 20
        return cls(np.full((8 * (ORDERS + 1), ORDERS), 0.3),
                   np.repeat(np.stack([20 - prior, prior])[:, None], 8, axis=1))

    def _bits(self, grams: np.ndarray, near: Contexts, far: Contexts, seen: int):
        """Per bit: its value, opinions, gate and mixed logit.  ``seen`` is taken
        off the counts of what happened, to judge counted text as if unseen."""
        own, back = zip(*(np.unique(_after(grams, k), return_inverse=True) for k in LENGTHS))
        found = zip(*((near if k in SHARED else far).distinct_bits(x, k) for k, x in zip(LENGTHS, own)))
        for i, counts in enumerate(found):
            bit = (grams >> np.uint64(7 - i) & np.uint64(1)).astype(np.int64)
            opinions, known = np.empty((len(grams), ORDERS)), np.zeros(len(grams), dtype=np.int64)
            for k, (value, zero, one) in enumerate(counts):
                if seen:
                    zero, one = np.maximum(0, zero - ~value), np.maximum(0, one - value)
                opinions[:, k] = np.log((one + 0.05) / (zero + 0.05))[back[k]]
                known[(zero + one >= 2)[back[k]]] = k + 1
            gate = i * (ORDERS + 1) + known
            yield i, bit, opinions, gate, np.clip((opinions * self.weights[gate]).sum(axis=1), -8, 8)

    def learn(self, grams: np.ndarray, times: np.ndarray, near: Contexts, far: Contexts,
              rate: float = 0.4, batch: int = 4096) -> None:
        """One online step for each batch of counted grams."""
        for at in range(0, len(grams), batch):
            share = times[at:at + batch]
            for i, bit, opinions, gate, logit in self._bits(grams[at:at + batch], near, far, 1):
                error = (bit - _squash(logit)) * share
                total = np.bincount(gate, weights=share, minlength=len(self.weights))
                for k in range(ORDERS):
                    step = np.bincount(gate, weights=error * opinions[:, k], minlength=len(self.weights))
                    self.weights[:, k] += rate * step / np.maximum(total, 1)
                place = np.rint((logit + 8) * (BINS - 1) / 16).astype(np.int64)
                for value in (0, 1):
                    self.outcomes[value, i] += np.bincount(place, weights=share * (bit == value), minlength=BINS)

    def log10(self, grams: np.ndarray, near: Contexts, far: Contexts) -> np.ndarray:
        """Logarithm of each gram's last byte after the others."""
        out = np.zeros(len(grams))
        refined = _stretch((self.outcomes[1] + 0.5) / (self.outcomes.sum(axis=0) + 1))
        for i, bit, _, _, logit in self._bits(grams, near, far, 0):
            place = np.clip((logit + 8) * (BINS - 1) / 16, 0, BINS - 1.000001)
            low = place.astype(np.int64)
            part = place - low
            better = refined[i, low] * (1 - part) + refined[i, low + 1] * part
            p = _squash((logit + better) / 2)
            out += np.log10(np.where(bit == 1, p, 1 - p))
        return out


def _packed(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in zip(*columns.values())])


def _shares(part: np.ndarray, parts: int) -> list[np.ndarray]:
    part = part.astype(np.min_scalar_type(parts))       # short numbers are sorted faster
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed byte by byte: the high bytes of small numbers take no room."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _restore(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _squeeze_sorted(keys: np.ndarray) -> bytes:
    """Distinct keys by their distances, then how often each stands."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    distances = _squeeze(np.diff(keys[first], prepend=np.uint64(0)))
    return len(distances).to_bytes(8, "little") + distances + _squeeze(np.diff(np.append(first, len(keys))).astype("u4"))


def _restore_distinct(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = 8 + int.from_bytes(data[:8], "little")
    return np.cumsum(_restore(data[8:end], "u8"), dtype=np.uint64), _restore(data[end:], "u4")


def _restore_sorted(data: bytes) -> np.ndarray:
    return np.repeat(*_restore_distinct(data))


def _share(grams: np.ndarray) -> np.ndarray:
    """The step in which grams are joined; one for all that share three context bytes."""
    return (grams >> np.uint64(40)).astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16) & np.uint32(SHARES - 1)


def _near_unit(grams: np.ndarray, parts: int) -> np.ndarray:
    """Where grams are counted: one place for all that share three context bytes."""
    return (mix(grams >> np.uint64(40)) % np.uint64(parts // SHARES)).astype(np.int64) * SHARES + _share(grams)


def _count_grams(parts: int):
    """All grams of a task's texts, dealt by their nearest context bytes, and how
    often each is in texts to learn from."""
    def run(batches):
        keys, times = [np.zeros(0, np.uint64)], [np.zeros(0)]
        for batch in batches:
            for held in (False, True):
                here = batch.filter(pc.equal(batch.column("held_out"), held))
                for chunk in chunks(here.column("text")):
                    own = np.sort(byte_grams(chunk)[0])
                    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    keys.append(own[first])
                    times.append(np.diff(np.append(first, len(own))) * (0.0 if held else 1.0))
                    if sum(map(len, keys)) > 4_000_000:
                        keys, times = ([x] for x in _merge(keys, times))
                        if len(keys[0]) > 3_000_000:
                            yield from deal(keys[0], times[0])
                            keys, times = [np.zeros(0, np.uint64)], [np.zeros(0)]
        yield from deal(*_merge(keys, times))

    def deal(keys, times):
        for p, own in enumerate(_shares(_near_unit(keys, parts), parts)):
            if len(own):
                yield _packed(unit=[p], keys=[_squeeze_sorted(keys[own])], times=[_squeeze(times[own].astype("i8"))])
    return run


def _arrays(table: pa.Table, column: str, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]


def _counted(table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, times in zip(table.column("keys").to_pylist(), table.column("times").to_pylist()):
        yield _restore_sorted(keys), _restore(times, "i8").astype(float)


def _sum_grams(batches):
    for table in units(batches):
        keys, times = _merge(*zip(*_counted(table)))
        yield _packed(share=[table.column("unit")[0].as_py() % SHARES],
                      keys=[_squeeze_sorted(keys)], times=[_squeeze(times.astype("i8"))])


def _short_contexts(batches):
    for batch in batches:
        for keys, times in _counted(batch):
            near, found = _merge([keys & np.uint64(0xFFFF0000000000FF)], [times])
            yield _packed(keys=[_squeeze_sorted(near)], times=[_squeeze(found.astype("i8"))])


def gram_counts(rows: DataFrame) -> DataFrame:
    """Distinct grams of all ``rows`` (text, held_out), each with its number in
    those not held out; all that share three context bytes are in one row."""
    parts = SHARES * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select("text", "held_out").mapInArrow(_count_grams(parts), "unit long, keys binary, times binary")
    return stored(spread(dealt, "unit").sortWithinPartitions("unit")
                  .mapInArrow(_sum_grams, "share long, keys binary, times binary"), "gram-counts", 64, free_shuffles=True)


def gram_scores(grams: DataFrame, parts: int) -> list[DataFrame]:
    """Scores of the distinct grams of each share, dealt by gram: unit, keys, scores."""
    spark = grams.sparkSession
    keys, times = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for row in grams.mapInArrow(_short_contexts, "keys binary, times binary").toLocalIterator():
        keys.append(_restore_sorted(bytes(row["keys"])))
        times.append(_restore(bytes(row["times"]), "i8").astype(float))
        if sum(map(len, keys[1:])) > 2_000_000:
            keys, times = ([x] for x in _merge(keys, times))
    short = spark.sparkContext.broadcast(_merge(keys, times))

    def learn(batches):
        model, seen, near = Mixer.fresh(), 0.0, Contexts(*short.value, SHARED)
        for batch in batches:
            for keys, times in _counted(batch):
                far = Contexts(keys, times, LENGTHS[len(SHARED):])
                order = np.argsort(mix(keys))               # no order for the learning to lean on
                order = order[times[order] > 0]
                model.learn(keys[order], times[order], near, far)
                seen += times.sum()
        yield _packed(seen=[seen], weights=[(model.weights * seen).ravel().tolist()],
                      outcomes=[model.outcomes.ravel().tolist()])
    lessons = stored(grams.mapInArrow(learn, "seen double, weights array<double>, outcomes array<double>"), "weights", 16)
    model = Mixer.fresh()
    seen = lessons.agg(F.sum("seen")).first()[0]
    if seen:
        for name, scale in (("weights", seen), ("outcomes", 1)):
            found = lessons.select(F.posexplode(name)).groupBy("pos").agg(F.sum("col").alias("x")).collect()
            total = np.array([r["x"] for r in sorted(found, key=lambda r: r["pos"])]) / scale
            setattr(model, name, total.reshape(getattr(model, name).shape))

    def score(batches):
        near = Contexts(*short.value, SHARED)
        for batch in batches:
            for keys, times in _counted(batch):
                far = Contexts(keys, times, LENGTHS[len(SHARED):])
                found = np.concatenate([model.log10(keys[a:a + 16384], near, far) for a in range(0, len(keys), 16384)])
                for p, own in enumerate(_shares(_gram_unit(keys, parts), parts)):
                    if len(own):
                        yield _packed(unit=[p], keys=[_squeeze_sorted(keys[own])], scores=[found[own].astype("f4").tobytes()])
    return [grams.where(F.col("share") == share).mapInArrow(score, "unit long, keys binary, scores binary")
            for share in range(SHARES)]


def _gram_unit(grams: np.ndarray, parts: int) -> np.ndarray:
    return (mix(grams) % np.uint64(parts)).astype(np.int64)


_END = np.uint64(0x0123456789ABCDEF)        # stands for the end token among word fingerprints


def _pack(texts: pa.Table, group: int) -> Iterator[pa.RecordBatch]:
    texts = texts.combine_chunks()
    ids, text, held = (texts.column(c).chunk(0) for c in ("id", "text", "held_out"))
    for number, chunk in enumerate(chunks(text, GROUP_BYTES)):
        ends = pa.array([0, chunk.rows], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([group + number]), pa.ListArray.from_arrays(ends, ids.slice(chunk.first, chunk.rows)),
             pa.ListArray.from_arrays(ends, held.slice(chunk.first, chunk.rows)),
             pa.array([_squeeze(chunk.data)]), pa.array([_squeeze(chunk.bounds)])],
            ["group", "ids", "held_out", "data", "bounds"])


def _group_texts(batches):
    """Neighbouring texts in groups of about ``GROUP_BYTES``, a row for each."""
    group = TaskContext.get().partitionId() << 32
    waiting: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if waiting and (batch is None or sum(b.nbytes for b in waiting) + batch.nbytes > GROUP_BYTES):
            for row in _pack(pa.Table.from_batches(waiting), group):
                yield row
                group += 1
            waiting = []
        if batch is not None and len(batch):
            waiting.append(batch)


def _groups(batches) -> Iterator[tuple[int, Chunk, np.ndarray]]:
    """Number, texts, and which of them are held out."""
    for batch in batches:
        for row in batch.select(["group", "held_out", "data", "bounds"]).to_pylist():
            yield (row["group"], Chunk(0, _restore(row["data"], "u1"), _restore(row["bounds"], "i8")),
                   np.array(row["held_out"], dtype=bool))


_POSTINGS = "group long, unit long, rows long, keys binary, texts binary, times binary"


def _word_postings(parts: int):
    """Which text of a group has which word how often, by part of the vocabulary."""
    def run(batches):
        for group, chunk, held in _groups(batches):
            code, at = words(chunk)
            text = np.append(np.repeat(np.arange(chunk.rows), np.diff(at)), np.arange(chunk.rows))
            distinct, word = np.unique(np.append(code, np.full(chunk.rows, _END)), return_inverse=True)
            pair, times = np.unique(word.astype(np.int64) << 32 | text, return_counts=True)
            word, text = pair >> 32, pair & 0xFFFFFFFF
            times = np.where(held[text], times, -times)     # below 0: learned from
            part = (distinct[word] >> np.uint64(20)).astype(np.int64) % parts
            for p, own in enumerate(_shares(part, parts)):
                if len(own):
                    yield _packed(group=[group], unit=[p], rows=[chunk.rows], keys=[_squeeze_sorted(distinct[word[own]])],
                                  texts=[_squeeze(text[own].astype("u4"))], times=[_squeeze(times[own].astype("i4"))])
    return run


def _gram_postings(share: int, parts: int):
    """Which text of a group has which gram of a share, by part of the grams."""
    def run(batches):
        for group, chunk, _ in _groups(batches):
            grams, bounds = byte_grams(chunk)
            mine = np.flatnonzero(_share(grams) == share)
            text = np.repeat(np.arange(chunk.rows, dtype="u4"), np.diff(bounds))[mine]
            grams = grams[mine]
            order = np.argsort(grams)
            grams, text = grams[order], text[order]
            for p, own in enumerate(_shares(_gram_unit(grams, parts), parts)):
                if len(own):
                    yield _packed(group=[group], unit=[p], rows=[chunk.rows], keys=[_squeeze_sorted(grams[own])],
                                  texts=[_squeeze(text[own])], times=[b""])
    return run


def _word_sums(batches):
    """For a part of the vocabulary and each group of texts: every text's sum of
    log10(count + 0.1) over its words, how many of them were counted, and how many
    there are.  The part's own totals are a row of group -1."""
    for table in units(batches):
        keys = [_restore_sorted(x) for x in table.column("keys").to_pylist()]
        times, texts = ([_restore(x, kind) for x in table.column(c).to_pylist()] for c, kind in (("times", "i4"), ("texts", "u4")))
        distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(back, weights=np.maximum(0, -np.concatenate(times)), minlength=len(distinct))
        yield _packed(unit=[-1], sums=[np.array([count.sum(), (count > 0).sum()], dtype=float).tobytes()])
        at = 0
        for group, rows, own, text in zip(table.column("group").to_pylist(), table.column("rows").to_pylist(), times, texts):
            here = count[back[at:at + len(own)]]
            at += len(own)
            n = np.abs(own)
            yield _packed(unit=[group], sums=[b"".join(
                np.bincount(text, weights=w, minlength=rows).tobytes() for w in (n * np.log10(here + 0.1), n * (here > 0), n))])


def _gram_sums(batches):
    """For a part of the grams and each group of texts: every text's sum of scores.
    A part's scores come first (group -1); only they are held."""
    unit = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["unit"] != unit:
                unit, keys, scores, ready = row["unit"], [], [], False
            if row["group"] < 0:
                keys.append(_restore_sorted(row["keys"]))
                scores.append(np.frombuffer(row["times"], "f4"))
                continue
            if not ready:
                keys, scores, ready = np.concatenate(keys), np.concatenate(scores), True
                order = np.argsort(keys)
                keys, scores = keys[order], scores[order]
            distinct, times = _restore_distinct(row["keys"])
            found = np.repeat(scores[np.searchsorted(keys, distinct)], times)
            yield _packed(unit=[row["group"]], sums=[
                np.bincount(_restore(row["texts"], "u4"), weights=found, minlength=row["rows"]).tobytes()])


def _add(batches):
    """Sums of the parts of each group."""
    for table in units(batches):
        total = 0
        for part in table.column("sums").to_pylist():
            total = total + np.frombuffer(part, "f8")
        yield _packed(unit=[table.column("unit")[0].as_py()], sums=[total.tobytes()])


def _sums(postings: DataFrame, add_up) -> DataFrame:
    """One row for each group (``unit``), with the ``sums`` of its texts."""
    kind = "unit long, sums binary"
    found = spread(postings, "unit").sortWithinPartitions("unit", "group").mapInArrow(add_up, kind)
    return stored(spread(found, "unit").sortWithinPartitions("unit").mapInArrow(_add, kind), "sums", 8, free_shuffles=True)


def _by_text(batches):
    """A row for each text from its group's sums over words and over each share of grams."""
    for batch in batches:
        for row in range(len(batch)):
            ids, held = (batch.column(c).slice(row, 1).flatten() for c in ("ids", "held_out"))
            logs, known, tokens = np.frombuffer(batch.column("words")[row].as_py(), "f8").reshape(3, -1)
            score = sum(np.frombuffer(x, "f8") for x in batch.column("grams")[row].as_py())
            yield pa.RecordBatch.from_arrays(
                [ids, held, *(pa.array(np.rint(x).astype(np.int64)) for x in (tokens, known)), pa.array(logs), pa.array(score)],
                ["id", "held_out", "n_tokens", "n_known", "logs", "score"])


def likelihoods(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.

    Rows that do not meet ``held_out`` are learned from.  Tokens are words (runs
    without white space, A-Z lower-cased) and one end; the base score smooths
    their frequencies by 0.1.  NULL is an empty text, which consists of its end.
    Repeated rows are scored each, and learned from as often as they occur.
    """
    rows = input_columns(docs.withColumn("_held", F.coalesce(held_out, F.lit(False))),
                         id=id_col, text=text_col, held_out="_held")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema["id"].dataType.simpleString()
    grams = gram_counts(rows)
    groups = stored(rows.mapInArrow(_group_texts, (
        f"group long, ids array<{kind}>, held_out array<boolean>, data binary, bounds binary")), "text-groups")
    by_word = _sums(groups.mapInArrow(_word_postings(parts), _POSTINGS), _word_sums)
    by_gram = []
    for share, scores in enumerate(gram_scores(grams, parts)):
        scores = scores.select(F.lit(-1).cast("long").alias("group"), "unit", "keys", F.col("scores").alias("times"))
        postings = groups.mapInArrow(_gram_postings(share, parts), _POSTINGS)
        by_gram.append(_sums(postings.unionByName(scores, allowMissingColumns=True), _gram_sums))
    totals = by_word.where("unit < 0").first()
    tokens, kinds = np.frombuffer(totals["sums"], "f8") if totals else (0, 0)
    scale = float(np.log10(tokens + 0.1 * (kinds + 1)))
    every = reduce(DataFrame.unionByName, by_gram).groupBy("unit").agg(F.collect_list("sums").alias("grams"))
    texts = stored(
        groups.select(F.col("group").alias("unit"), "ids", "held_out")
        .join(by_word.withColumnRenamed("sums", "words"), "unit").join(every, "unit")
        .mapInArrow(_by_text, f"id {kind}, held_out boolean, n_tokens long, n_known long, logs double, score double"),
        "text-sums", 64, free_shuffles=True)
    return texts.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                        F.lit(int(tokens)).cast("long").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * scale).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from nine tenths of them."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return likelihoods(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
