"""Language-model scores from a probabilistic suffix tree over the bytes of words.

The tree keeps contexts of different lengths. A longer context stays only if it occurs often
enough and its next-byte distribution diverges from that of the context without its oldest
byte. Distributions are smoothed with those of shorter contexts. A text is scored byte by
byte with its longest kept suffix.

The tree grows with the texts it learns from, so it is a stored table. It is dealt into
buckets by the last three bytes of a context: all longer contexts lie in the same bucket.
Texts ask each bucket once for the bytes they hold.

A text is its lower-cased words with single spaces between them, and an end sign. So its
probability compares with that of any model over the same words, such as the smoothed word
frequencies that ``score_texts`` returns beside it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.language_id import held_out
from listenlake.llm.packing import pack, unpack_bytes
from listenlake.llm.stage import stage
from listenlake.llm.text import block_ranges
from listenlake.sources.tables import table_path

DEPTH = 6
SHORT = 2  # contexts up to this length are few in any corpus, and every task holds them
LEAST_COUNT = 20  # occurrences of a context
# Gain in log-likelihood over the shorter context, in nats for each occurrence.
LEAST_DIVERGENCE = 0.002
_PRIOR = 20.0  # weight of the shorter context's distribution, in occurrences
_BUCKETS = 4093  # a prime, so that the remainder depends on all bytes
_COUNT_BYTES, _CHUNK_BYTES = 8 << 20, 8 << 20
_DEALT = "bucket long, chunk long, place long, size long, grams binary, counts binary"
_MERGED = "size long, grams binary, counts binary"


def _split_words(texts: pa.Array) -> pa.Array:
    """The lower-cased (A-Z) words of each text and an empty one, which stands for its end."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.binary()), b"").view(pa.string()))
    # With a space behind, each text splits into its words and one empty string.
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, " ", "")))


def _join_words(words: pa.Array) -> pa.Array:
    """Texts with single spaces between their words, from what ``_split_words`` returns."""
    return pc.ascii_rtrim_whitespace(pc.binary_join(words, " "))


def _runs(lines: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Every run of ``DEPTH`` bytes and its next byte as a number, some megabytes at a time, with
    the place of the first. Each line has an end sign behind it and is padded with zero bytes in front."""
    # The zero byte is the end sign, so none stays inside.
    padded = pc.binary_join_element_wise(pc.replace_substring(lines, "\0", "\1"), "\0" * (DEPTH + 1), "")
    ends = np.cumsum(pc.binary_length(padded).to_numpy(), dtype=np.int64)
    body = np.concatenate((np.zeros(DEPTH, np.uint8), np.frombuffer(padded.buffers()[2], np.uint8, ends[-1])))
    # Runs that reach from one text into the padding of the next predict nothing.
    unreal = (ends[:-1, None] + np.arange(-DEPTH, 0)).ravel()
    for lo in range(0, ends[-1] - DEPTH, _COUNT_BYTES):
        # Eight bytes from each place on, without those behind the run.
        grams = np.ndarray(min(_COUNT_BYTES, ends[-1] - DEPTH - lo), ">u8", body, lo, (1,)).astype(np.uint64)
        grams >>= 8 * (7 - DEPTH)
        grams = grams.view(np.int64)
        grams[unreal[(unreal >= lo) & (unreal < lo + len(grams))] - lo] = -1
        yield lo, grams


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each different one of sorted values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _different(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_firsts(values)]


def _sums(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    grams = grams[order]
    first = _firsts(grams)
    return grams[first], np.add.reduceat(n[order], first) if len(first) else n


def _bucket(gram):
    """The bucket of a run (one or an array), by the last three bytes of its context."""
    return (gram & 0xFFFFFF00).astype(np.uint32) % _BUCKETS


def _deal(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, buckets, offsets): the order that brings buckets together, and where each begins."""
    bucket = _bucket(grams).astype(np.int16)
    order = np.argsort(bucket, kind="stable")
    first = _firsts(bucket[order])
    return order, bucket[order][first].astype(np.int64), np.append(first, len(grams))


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each range of numbers, compressed with the first bytes of all together, then the second ones."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.array([pa.compress(raw[:, a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(offsets.tolist(), offsets[1:].tolist())], pa.binary())


def _unpack(packed: list[bytes], sizes: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """The numbers of all ranges in one array."""
    width, ends = np.dtype(kind).itemsize, np.cumsum(sizes, dtype=np.int64).tolist()
    raw = np.empty((width, ends[-1] if ends else 0), np.uint8)
    for x, start, end in zip(packed, [0, *ends], ends):
        raw[:, start:end] = np.frombuffer(pa.decompress(x, (end - start) * width, "zstd"), np.uint8).reshape(width, end - start)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def _dealt(chunk: int, place: int, grams: np.ndarray, n: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each bucket. Without ``n``, the rows ask for the chances of the runs."""
    order, buckets, offsets = _deal(grams)
    many = len(buckets)
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets), pa.array(np.full(many, chunk)), pa.array(np.full(many, place)), pa.array(np.diff(offsets)),
         _pack(grams[order], offsets), pa.nulls(many, pa.binary()) if n is None else _pack(n[order], offsets)],
        ["bucket", "chunk", "place", "size", "grams", "counts"])


def _whole_buckets(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and their summed counts, some whole buckets at a time; the input is sorted by bucket."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    limit = _COUNT_BYTES // 4
    joined = lambda: _sums(*(np.concatenate(x) for x in zip(*held)))
    for grams, n in batches:
        if not len(grams):
            continue
        bucket = _bucket(grams)
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut or held and _bucket(held[0][0][0]) != bucket[-1]:
            held.append((grams[:cut], n[:cut]))
            yield joined()
            held, limit = [], _COUNT_BYTES // 4
        held.append((grams[cut:].copy(), n[cut:].copy()))
        if sum(len(g) for g, _ in held) > limit:
            held = [joined()]
            limit = max(limit, 2 * len(held[0][0]))
    if held:
        yield joined()


def _merged_contexts(texts: DataFrame, text_col: str) -> DataFrame:
    """(size, grams, counts): occurrences of every run of ``DEPTH`` bytes and its next byte, over all
    texts. Each row holds some whole buckets, packed, so later steps need not bring them together again."""
    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in block_ranges(batch.column(0), _COUNT_BYTES):
                for _, grams in _runs(_join_words(_split_words(batch.column(0).slice(lo, hi - lo)))):
                    grams.sort()  # in place: this array is the largest thing that a task holds
                    grams = grams[np.searchsorted(grams, 0):]
                    first = _firsts(grams)
                    yield _dealt(0, 0, grams[first], np.diff(first, append=len(grams)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _whole_buckets(tuple(_unpack(b.column(c).to_pylist(), b.column("size").to_numpy()) for c in ("grams", "counts"))
                                       for b in batches):
            whole = np.array([0, len(grams)])
            yield pa.RecordBatch.from_arrays([pa.array([len(grams)]), _pack(grams, whole), _pack(n, whole)], ["size", "grams", "counts"])

    return texts.select(text_col).mapInArrow(count_runs, _DEALT).repartition("bucket").sortWithinPartitions("bucket").select(
        "size", "grams", "counts").mapInArrow(merge, _MERGED)


def _each_merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and counts of each row of merged contexts."""
    for batch in batches:
        for k in range(batch.num_rows):
            size = np.array([batch.column("size")[k].as_py()])
            yield tuple(_unpack([batch.column(c)[k].as_py()], size) for c in ("grams", "counts"))


def _sum_ends(merged: DataFrame, length: int) -> DataFrame:
    """(gram, n): occurrences of every run of ``length`` bytes and its next byte."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _each_merged(batches):
            grams, n = _sums(grams & (1 << 8 * (length + 1)) - 1, n)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return merged.mapInArrow(shorten, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_contexts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n): occurrences of every run of ``DEPTH`` bytes and its next byte, over all texts.

    The start of a text is padded with zero bytes, so shorter contexts are sums of these.
    """
    return _sum_ends(_merged_contexts(texts, text_col), DEPTH)


class _Level:
    """Kept contexts of one length: how often each next byte followed them."""

    def __init__(self, length: int, grams: np.ndarray, n: np.ndarray):
        first = _firsts(grams >> 8)
        self.mask, self.grams, self.n, self.contexts = (1 << 8 * (length + 1)) - 1, grams, n, grams[first] >> 8
        self.sizes = np.add.reduceat(n, first) if len(first) else n

    def refine(self, grams: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The chance of each run's last byte, given that by shorter contexts."""
        if not len(self.grams):
            return chance
        own = grams & self.mask
        at = np.minimum(np.searchsorted(self.contexts, own >> 8), len(self.contexts) - 1)
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        n = np.where(self.grams[place] == own, self.n[place], 0)
        return np.where(self.contexts[at] == own >> 8, (n + _PRIOR * chance) / (self.sizes[at] + _PRIOR), chance)


def _prune(grams: np.ndarray, n: np.ndarray, lengths: range, above: tuple[np.ndarray, np.ndarray] | None, least_count: int,
           least_divergence: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], tuple[np.ndarray, np.ndarray] | None]:
    """Runs and counts of the kept contexts of each length, and the shares of next bytes at the last
    length. ``above`` has those of the length before the first. The empty context always stays."""
    kept = []
    for length in lengths:
        runs, counts = _sums(grams & (1 << 8 * (length + 1)) - 1, n)
        first = _firsts(runs >> 8)
        if len(first):
            sizes, many = np.add.reduceat(counts, first), np.diff(first, append=len(runs))
            share = counts / np.repeat(sizes, many)
            if above:
                shorter = above[1][np.searchsorted(above[0], runs & (1 << 8 * length) - 1)]
                gain = np.add.reduceat(share * np.log(share / shorter), first)
                stays = np.repeat((sizes >= least_count) & (gain >= least_divergence), many)
            else:
                stays = np.ones(len(runs), bool)
            above = runs, share
            runs, counts = runs[stays], counts[stays]
        kept.append((runs, counts))
    return kept, above


@dataclass
class SuffixTree:
    short: list[tuple[np.ndarray, np.ndarray]]  # runs and counts of contexts up to the length SHORT
    long: DataFrame  # those of longer ones: a row for each bucket and length (``place``)


def train_suffix_tree(texts: DataFrame, text_col: str = "text", least_count: int = LEAST_COUNT,
                      least_divergence: float = LEAST_DIVERGENCE) -> SuffixTree:
    """Learn from all texts. Only contexts of up to ``SHORT`` bytes come to the Spark driver.
    Without texts, all bytes are equally likely."""
    merged = stage(_merged_contexts(texts, text_col), "contexts")
    ends = _sum_ends(merged, SHORT).toArrow()
    short, above = _prune(*(ends.column(c).to_numpy() for c in ("gram", "n")), range(SHORT + 1), None, least_count, least_divergence)
    sent = texts.sparkSession.sparkContext.broadcast(above)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = range(SHORT + 1, DEPTH + 1)
        for part in _each_merged(batches):
            for length, (runs, n) in zip(lengths, _prune(*part, lengths, sent.value, least_count, least_divergence)[0]):
                if len(runs):
                    yield _dealt(-1, length, runs, n)

    return SuffixTree(short, stage(merged.mapInArrow(prune, _DEALT), "suffix-tree"))


def _unpack_words(packed: list[bytes]) -> pa.Array:
    """The words of all lists in one array."""
    return pc.split_pattern(pa.array([b"\n".join(map(unpack_bytes, packed))], pa.binary()).view(pa.string()), "\n").flatten()


def _lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _tokens(chunk: pa.RecordBatch, k: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(different words, numbers of the words of all texts, tokens of each text) of the k-th chunk."""
    sizes = chunk.column("sizes")[k].values.to_numpy()
    return (_unpack_words([chunk.column("words")[k].as_py()]),
            _unpack([chunk.column("tokens")[k].as_py()], np.array([sizes.sum()]), np.int32), sizes)


def _lines(words: pa.Array, tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The lines of a chunk's texts, from its numbered words."""
    return _join_words(_lists(words.take(pa.array(tokens)), np.append(0, np.cumsum(sizes))))


def _hashes(words: list[bytes]) -> np.ndarray:
    """32 bits for each word. A chunk has its words in this order, so that sections of the vocabulary are ranges."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _pack_words(words: list[bytes]) -> bytes:
    return pack(np.frombuffer(b"\n".join(words), np.uint8))


def _word_counts(chunks: DataFrame, sections: int) -> DataFrame:
    """(chunk, section, size, counts, total, different): how often each of a chunk's different words was
    learned in all chunks, by section of the vocabulary. One row of each section has its learned words in
    ``total`` and the different ones among them. A task holds one section's words of all chunks."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, counts in zip(*(batch.column(c).to_pylist() for c in ("chunk", "words", "counts"))):
                words = unpack_bytes(words).split(b"\n")
                section = _hashes(words) * sections >> 32
                first = _firsts(section)
                offsets = np.append(first, len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(section[first]), pa.array(np.full(len(first), chunk)), pa.array(np.diff(offsets)),
                     pa.array([_pack_words(words[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()),
                     _pack(_unpack([counts], np.array([len(words)])), offsets)],
                    ["section", "chunk", "size", "words", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for section, own in groupby(rows, lambda row: row[0]):
            _, chunk, size, words, counts = zip(*own)
            number = _unpack_words(words).dictionary_encode().indices.to_numpy()
            learned = np.bincount(number, _unpack(counts, size)).astype(np.int64)  # exact up to 2 ** 53
            once = lambda n: pa.array([int(n)] + [0] * (len(chunk) - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk), pa.array([section] * len(chunk)), pa.array(size), _pack(learned[number], np.append(0, np.cumsum(size))),
                 once(learned.sum()), once(np.count_nonzero(learned))],
                ["chunk", "section", "size", "counts", "total", "different"])

    return (chunks.select("chunk", "words", "counts").mapInArrow(send, "section long, chunk long, size long, words binary, counts binary")
            .repartition("section").sortWithinPartitions("section")
            .mapInArrow(add, "chunk long, section long, size long, counts binary, total long, different long"))


def _chances(chunks: DataFrame, tree: SuffixTree) -> DataFrame:
    """(chunk, chances): log10 chances of the different runs of each chunk, by place and bucket."""
    sent = chunks.sparkSession.sparkContext.broadcast(tree.short)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                for lo, grams in _runs(_lines(*_tokens(batch, k))):
                    grams.sort()
                    grams = grams[np.searchsorted(grams, 0):]
                    yield _dealt(batch.column("chunk")[k].as_py(), lo, grams[_firsts(grams)])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = [_Level(length, *x) for length, x in enumerate(sent.value)]
        long, at = [], -1
        for batch in batches:
            bucket, chunk, size = (batch.column(c).to_numpy() for c in ("bucket", "chunk", "size"))
            grams, ends = _unpack(batch.column("grams").to_pylist(), size), np.append(0, np.cumsum(size))
            found = np.zeros(len(grams), np.float32)
            for a, b in zip(first := _firsts(bucket), np.append(first[1:], len(bucket))):
                if bucket[a] != at:
                    long, at = [], bucket[a]
                while a < b and chunk[a] < 0:  # the tree's rows come first
                    long.append(_Level(batch.column("place")[int(a)].as_py(), grams[ends[a]:ends[a + 1]].copy(),
                                       _unpack([batch.column("counts")[int(a)].as_py()], size[a:a + 1])))
                    a += 1
                asked = grams[ends[a]:ends[b]]
                runs = _different(asked)  # many chunks ask for the same ones
                chance = np.full(len(runs), 1 / 256)
                for level in short + long:
                    chance = level.refine(runs, chance)
                found[ends[a]:ends[b]] = np.log10(chance)[np.searchsorted(runs, asked)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("chunk", "place", "bucket", "size")), _pack(found, ends)],
                ["chunk", "place", "bucket", "size", "chances"]).filter(pa.array(chunk >= 0))

    order = ["bucket", "chunk", "place"]
    return (chunks.select("chunk", "sizes", "tokens", "words").mapInArrow(ask, _DEALT).union(tree.long)
            .repartition("bucket").sortWithinPartitions(*order)
            .mapInArrow(answer, "chunk long, place long, bucket long, size long, chances binary")
            .groupBy("chunk").agg(F.collect_list(F.struct("place", "bucket", "size", "chances")).alias("chances")))


def _runs_by_text(grams: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(different runs, occurrences of each, texts of all occurrences) of up to 256 texts, which begin at ``cuts``.

    A run has seven bytes. The eighth numbers its text, so plain numbers are sorted, which is much
    faster than finding the order of runs."""
    part, text = grams[cuts[0]:cuts[-1]], np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
    real = part >= 0
    keys = part[real].view(np.uint64) << 8 | text[real]
    keys.sort()
    runs = (keys >> 8).view(np.int64)
    first = _firsts(runs)
    return runs[first], np.diff(first, append=len(runs)), keys.astype(np.uint8)


def _tree_scores(lines: pa.Array, answers: pa.StructArray) -> np.ndarray:
    """log10 probability of each line."""
    place, bucket, size = (answers.field(i).to_numpy() for i in range(3))
    order = np.lexsort((bucket, place))
    chances = _unpack(answers.field(3).take(pa.array(order)).to_pylist(), size[order], np.float32)
    starts = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + DEPTH + 1, dtype=np.int64))
    total, done = np.zeros(len(lines)), 0
    for lo, grams in _runs(lines):
        cuts = np.clip(starts - lo, 0, len(grams))
        parts = [_runs_by_text(grams, cuts[a:a + 257]) for a in range(0, len(lines), 256)]
        runs = _different(np.concatenate([own for own, _, _ in parts]))
        each = np.empty(len(runs), np.float32)
        each[_deal(runs)[0]] = chances[done:done + len(runs)]
        done += len(runs)
        for a, (own, many, text) in zip(range(0, len(lines), 256), parts):
            sums = np.bincount(text, np.repeat(each[np.searchsorted(runs, own)], many), 256)
            total[a:a + 256] += sums[:len(total) - a]
    return total


_CHUNK = "chunk long, ids array<long>, held array<boolean>, sizes array<long>, tokens binary, words binary, counts binary"


def score_texts(docs: DataFrame, tree: SuffixTree, held: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``score`` is the tree's log10 probability of the text. ``base_score`` is that of its
    words and end by their smoothed frequencies in the rows where ``held`` is false. Null
    texts are empty and have the end only.

    Texts are numbered by word in chunks of a few megabytes. Each chunk asks once for the
    counts of its different words, packed by section of the vocabulary, so neither a join nor
    a shuffle sees a row for every word. It asks the tree in the same way for the chances of
    its different runs of bytes. Ids are returned as long numbers.
    """
    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)  # a task that runs again gives the same ones
        for batch in batches:
            ids, kept = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in block_ranges(batch.column(2), _CHUNK_BYTES):
                texts = _split_words(batch.column(2).slice(lo, hi - lo))
                coded, sizes = texts.flatten().dictionary_encode(), pc.list_value_length(texts).cast(pa.int64()).to_numpy()
                words = coded.dictionary
                words = pc.binary_join(_lists(words, np.array([0, len(words)])), "\n")[0].as_buffer().to_pybytes().split(b"\n")
                order, number = np.argsort(_hashes(words)), np.empty(len(words), np.int32)
                number[order] = np.arange(len(words))
                tokens, words = number[coded.indices.to_numpy()], [words[i] for i in order.tolist()]
                learned = np.repeat([not h for h in kept[lo:hi]], sizes)
                counts, whole = np.bincount(tokens[learned], minlength=len(words)), lambda x: np.array([0, len(x)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(numbers)]), pa.array([ids[lo:hi]], pa.list_(pa.int64())), pa.array([kept[lo:hi]], pa.list_(pa.bool_())),
                     pa.array([sizes], pa.list_(pa.int64())), _pack(tokens, whole(tokens)),
                     pa.array([_pack_words(words)], pa.binary()), _pack(counts, whole(counts))],
                    ["chunk", "ids", "held", "sizes", "tokens", "words", "counts"])

    chunks = stage(docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(held), F.lit(False)), F.col(text_col))
                   .mapInArrow(pack_texts, _CHUNK), "numbered-texts")
    # A section's share of the vocabulary and the number of its rows both grow more slowly than the corpus.
    sections = 16 * math.isqrt(max(1, chunks.count()))
    counted = stage(_word_counts(chunks, sections), "word-counts")
    seen = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, different = seen
        for batch in batches:
            for k in range(batch.num_rows):
                of = lambda name: batch.column(name)[k].values
                words, tokens, sizes = _tokens(batch, k)
                section, size = (of("found").field(i).to_numpy() for i in range(2))
                order = np.argsort(section)
                counts = _unpack(of("found").field(2).take(pa.array(order)).to_pylist(), size[order])
                starts = np.cumsum(sizes) - sizes
                base = np.add.reduceat(np.log10((counts + 0.1) / (total + 0.1 * (different + 1)))[tokens], starts)
                yield pa.RecordBatch.from_arrays(
                    [of("ids"), of("held"), of("sizes"), pa.array(np.add.reduceat((counts > 0).astype(np.int64)[tokens], starts)),
                     pa.array(np.full(len(sizes), total, np.int64)), pa.array(base),
                     pa.array(_tree_scores(_lines(words, tokens, sizes), of("chances")))],
                    [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    found = counted.groupBy("chunk").agg(F.collect_list(F.struct("section", "size", "counts")).alias("found"))
    return chunks.select("chunk", "ids", "held", "sizes", "tokens", "words").join(found, "chunk").join(_chances(chunks, tree), "chunk").mapInArrow(
        score, f"{id_col} long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, with a tenth held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", "text", held_out("doc_id", 10, 0).alias("held"))
    return score_texts(docs, train_suffix_tree(docs.where(~F.col("held"))), "held")
