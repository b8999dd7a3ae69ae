"""Remove documents that hold passages of a benchmark, found with suffix arrays.

Each batch of documents is a shard with a suffix array over its words.  Every
suffix of every benchmark item is looked up in it by binary search, one word
after the other, which gives the places where the item's words stand verbatim;
places that follow on from each other are joined to the longest match.

A document is contaminated if it shares ``WINDOW`` words in a row with an
item, or the whole of an item that has fewer.  Words are runs of digits,
letters and characters beyond ASCII, with A-Z in lower case.

The benchmark is sent to the executors in blocks of bounded size, and every
document is searched for each block.

Defined results: a null or empty text has no words and is clean; an item
without words never matches; items that share an id count once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.llm.texts import map_texts, shards

WINDOW = 10
#: Benchmark text in one broadcast block.
BLOCK_BYTES = 32 << 20
#: Document text under one suffix array; a longer text has one to itself.
SHARD_BYTES = 8 << 20

#: Digits, a-z and bytes beyond ASCII stay, A-Z become a-z, all else parts words.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

MATCHES = "array<struct<item: string, document_word: int, item_word: int, words: int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Benchmark:
    """The words of some items as numbers, and the windows to look for."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names, words, starts, lengths, owners = [], [], [], [], []
        for name, text in items:
            own = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            windows = range(max(1, len(own) - window + 1)) if own else ()
            starts += [len(words) + i for i in windows]
            lengths += [min(window, len(own))] * len(windows)
            owners += [len(self.names)] * len(windows)
            self.names.append((name, len(words)))
            words += own
        self.window = window
        self.words = np.array(words + [0] * window, dtype=np.int64)
        self.starts, self.lengths, self.owners = (np.array(x, dtype=np.int64) for x in (starts, lengths, owners))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes that start with a known word, sorted by at least ``depth`` words.

    Zero stands for a word that the benchmark lacks, or the end of a text.
    """
    places = np.flatnonzero(words)
    rank, step = np.concatenate([words, np.zeros(2 * depth, dtype=np.int64)]), 1
    while step < depth:
        pairs = rank[places] * (rank.max() + 1) + rank[places + step]
        rank[places] = np.unique(pairs, return_inverse=True)[1] + 1
        step *= 2
    return places[np.argsort(rank[places], kind="stable")]


def edge(column, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted word in its own range of sorted suffixes."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = column(np.where(open_, middle, 0))
        right = open_ & ((found <= wanted) if after else (found < wanted))
        low[right] = middle[right] + 1
        left = open_ & ~right
        high[left] = middle[left]
    return low


def find_windows(words: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and numbers of the benchmark windows that stand there."""
    suffixes = suffix_array(words, benchmark.window)
    words = np.concatenate([words, np.zeros(benchmark.window, dtype=np.int64)])
    alive = np.arange(len(benchmark.starts) if len(suffixes) else 0)
    low, high = np.zeros(len(alive), dtype=np.int64), np.full(len(alive), len(suffixes))
    whole = []
    for depth in range(benchmark.window):
        wanted = benchmark.words[benchmark.starts[alive] + depth]
        low, high = (edge(lambda i, d=depth: words[suffixes[i] + d], low, high, wanted, after) for after in (False, True))
        done = (benchmark.lengths[alive] == depth + 1) & (low < high)
        whole.append((alive[done], low[done], high[done]))
        on = (benchmark.lengths[alive] > depth + 1) & (low < high)
        alive, low, high = alive[on], low[on], high[on]
    found, low, high = map(np.concatenate, zip(*whole))
    counts = high - low
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return suffixes[np.repeat(low, counts) + offsets], np.repeat(found, counts)


def longest_matches(texts: list[list[bytes]], benchmark: Benchmark) -> list[list[dict]]:
    """For each text, where the words of items stand in it, as long as they go on."""
    number = benchmark.numbers.get
    words = np.array([x for text in texts for x in (*(number(word, 0) for word in text), 0)], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    places, windows = find_windows(words, benchmark)
    shift = places - benchmark.starts[windows]
    order = np.lexsort((places, shift, benchmark.owners[windows]))
    places, windows, shift = places[order], windows[order], shift[order]
    owners = benchmark.owners[windows]
    follows = (np.diff(places) == 1) & (np.diff(shift) == 0) & (np.diff(owners) == 0)
    first = np.flatnonzero(np.concatenate([[True], ~follows])[:len(places)])
    last = np.concatenate([first[1:], [len(places)]])[:len(first)] - 1
    matches: list[list[dict]] = [[] for _ in texts]
    lengths = places[last] - places[first] + benchmark.lengths[windows[last]]
    for text, place, window, length in zip(np.searchsorted(begins, places[first], "right") - 1, places[first].tolist(),
                                           windows[first], lengths.tolist(), strict=True):
        name, begin = benchmark.names[benchmark.owners[window]]
        matches[text].append({"item": name, "document_word": place - int(begins[text]),
                              "item_word": int(benchmark.starts[window]) - begin, "words": length})
    return matches


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with the columns ``n_words`` and ``matches``, the passages shared with benchmark items.

    A match names the item, the first word in the document and in the item, counted from 0, and its length.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body"))
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(Benchmark([(r.item, (r.body or "").encode()) for r in rows], window))

        def search(texts: list[bytes], sent=sent) -> list[list]:
            counts, matches = [], []
            for shard in shards(texts, SHARD_BYTES):
                words = [words_of(t) for t in shard]
                counts += map(len, words)
                matches += longest_matches(words, sent.value)
            return [counts, matches]

        documents = map_texts(documents, text, f"n_words long, matches_{block} {MATCHES}", search, keep_text=True)
    found = [f"matches_{block}" for block in range(blocks)]
    return documents.withColumn("matches", F.concat(*found)).drop(*found)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no passage with the benchmark, columns unchanged."""
    return benchmark_matches(documents, benchmark, **options).where(F.size("matches") == 0).select(documents.columns)
