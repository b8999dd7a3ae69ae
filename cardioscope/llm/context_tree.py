"""Score texts with a language model by context-tree weighting over bytes.

Each byte is eight binary decisions.  A decision's statistics are kept for
every context of 0 to ``DEPTH`` preceding bytes, as Krichevsky-Trofimov
estimates, and the weighting (Willems, Shtarkov and Tjalkens, 1995) mixes the
estimates of all depths by how well each predicted the training texts.  The
result is a probability for each text, and so its code length per byte.

The model reads words in lower case (A-Z only) with one space between them and
a line feed at the end, so spacing costs nothing.  Counts come from all
training texts.  Decisions met less than ``LEAST`` times share one estimate
with the others below the same context; all others are kept, so the model grows
with the corpus and is held as a table.

Decisions with the same bits before them and the same ``NEAR`` preceding bytes
form a subtree, and each subtree is weighted by itself.  Only the tree above
them, whose size the alphabet bounds, is sent to every executor.  Texts are
scored in shards: a shard asks for each of its distinct contexts once, the asked
contexts meet the table's part that holds them, and the answers return to the shard.

Beside it stands a plain word model: add-one estimates over all distinct
words.  Its frequent words, at most ``FREQUENT_WORDS``, are sent too; the rest
are looked up by a join.

Defined results: a null text is the empty text, of which only the end is
scored; a row without id is training text.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioscope.llm.texts import map_texts, shards, utf8
from cardioscope.session import materialize

#: At most 5: a byte and its context fill six bytes of a number.
DEPTH = 5
#: Preceding bytes that a subtree's contexts share.
NEAR = 2
#: Decisions met less often have no estimate of their own.
LEAST = 2
FREQUENT_WORDS = 1 << 18
#: The word model's token for the end of a text, which no word can be.
END = b"\n"

#: Text held as numbers at once; they take some fifty times its size.
SHARD_BYTES = 1 << 20
#: Text that asks for its contexts together.
ASKING_BYTES = 32 << 20
#: Rows of contexts or decisions weighed at once; a subtree is never cut.
WEIGHED_ROWS = 1 << 19
#: Text for each further part of the model's table.
PART_BYTES = 64 << 20
#: Text for each further copy of a part, among which the shards that ask are dealt.
COPY_BYTES = 8 << 30
#: Texts scored at once, numbered in the two bytes that a context leaves free.
MOST_TEXTS = 1 << 16
LOG_2 = np.log(2)


def plain(text: bytes) -> bytes:
    """The form of a text that the model reads."""
    return b" ".join(text.lower().split()) + END


def contexts(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the texts, itself and the ``depth`` bytes before it in one number.

    Before a text stand line feeds.
    """
    pad = END * depth
    joined = np.frombuffer(b"".join(x for text in texts for x in (pad, text)), np.uint8).astype(np.uint64)
    held = joined.copy()
    for back in range(1, depth + 1):
        held[back:] |= joined[:-back] << np.uint64(8 * back)
    own = np.ones(len(joined), dtype=bool)
    begins = np.cumsum([0] + [len(text) + depth for text in texts[:-1]])
    own[(begins[:, None] + np.arange(depth)).ravel()] = False
    return held[own]


def low_bytes(count: int) -> np.uint64:
    return np.uint64((1 << 8 * count) - 1)


def added_up(held: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct number, in order, with the sum of its counts."""
    order = np.argsort(held)
    held = held[order]
    first = np.flatnonzero(np.diff(held, prepend=~held[:1]))
    return held[first], np.add.reduceat(counts[order], first)


def context_counts(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (depth, context, byte) of some texts, the depth in the top byte, and their counts."""
    found, waiting = [], 0
    for shard in shards(texts, SHARD_BYTES):
        found.append(np.unique(contexts(shard, depth), return_counts=True))
        waiting += len(found[-1][0])
        if waiting > 2 * len(found[0][0]):
            found = [added_up(*map(np.concatenate, zip(*found)))]
            waiting = 0
    held, counts = map(np.concatenate, zip(*found))
    keys, sums = [], []
    for d in range(depth, -1, -1):
        held, counts = added_up(held & low_bytes(d + 1), counts)
        keys.append(held | np.uint64(d << 56))
        sums.append(counts)
    return np.concatenate(keys), np.concatenate(sums)


def decisions(held: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the byte's decision number ``bit`` in its context, and whether the answer is one.

    The key's low byte holds the bits decided before, after a leading one.
    """
    byte = held & np.uint64(255)
    before = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
    return held & ~np.uint64(255) | before, (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


def whole_groups(batches: Iterator[pa.RecordBatch], group: Callable[[np.ndarray], np.ndarray],
                 size: int = WEIGHED_ROWS) -> Iterator[list[np.ndarray]]:
    """Columns of about ``size`` rows at a time, cut only between groups of the first column, by which rows are sorted."""
    held: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        if batch.num_rows:
            held.append([column.to_numpy() for column in batch.columns])
            rows += batch.num_rows
        if rows >= size:
            columns = [np.concatenate(column) for column in zip(*held)]
            groups = group(columns[0].view(np.uint64))
            cut = int(np.flatnonzero(groups != groups[-1])[-1]) + 1 if groups[0] != groups[-1] else 0
            if cut:
                yield [column[:cut] for column in columns]
            held = [[column[cut:].copy() for column in columns]]
            # A group above the size waits for as many rows again, so that it is not copied for each batch.
            rows = len(held[0][0]) if cut else 0
    if held:
        yield [np.concatenate(column) for column in zip(*held)]


def context_of(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(8)


def subtree_of(keys: np.ndarray) -> np.ndarray:
    return keys & low_bytes(NEAR + 1)


def frequent_decisions(batches: Iterator[pa.RecordBatch], least: int = LEAST) -> Iterator[pa.RecordBatch]:
    """Zeros and ones of each decision met at least ``least`` times; a context's rows follow each other."""
    for keys, counts in whole_groups(batches, context_of):
        for bit in range(8):
            key, one = decisions(keys.view(np.uint64), bit)
            key, place = np.unique(key, return_inverse=True)
            zeros, ones = (np.bincount(place, counts * answer, len(key)).astype(np.int64) for answer in (~one, one))
            kept = zeros + ones >= least
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (key.view(np.int64), zeros, ones)],
                                             names=["key", "zeros", "ones"])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after six steps up; the error is below 1e-9."""
    y = x + 6
    steps = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - steps


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1.0)


def log10_bytes(keys: list[np.ndarray], ones: list[np.ndarray], held: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of each byte in its context, both as from ``contexts``.

    ``keys`` has the sorted decisions of each depth, ``ones`` their probabilities of a one.
    """
    result = np.zeros(len(held))
    for bit in range(8):
        key, one = decisions(held, bit)
        chance, open_ = np.full(len(held), 0.5), np.arange(len(held))
        for d in range(len(keys) - 1, -1, -1):
            if len(keys[d]):
                wanted = key[open_] & low_bytes(d + 1)
                place = np.minimum(np.searchsorted(keys[d], wanted), len(keys[d]) - 1)
                found = keys[d][place] == wanted
                chance[open_[found]] = ones[d][place[found]]
                open_ = open_[~found]
        result += np.log10(np.where(one, chance, 1 - chance))
    return result


def score_texts(texts: list[bytes], depth: int, log10: Callable[[np.ndarray], np.ndarray]) -> list[float]:
    """log10 probability of each text in plain form; ``log10`` gives that of distinct bytes in their contexts.

    A text's number stands below the contexts while they are sorted, so
    that each distinct context is looked up once and no order is undone.
    """
    if len(texts) > MOST_TEXTS:
        return score_texts(texts[:MOST_TEXTS], depth, log10) + score_texts(texts[MOST_TEXTS:], depth, log10)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(text) for text in texts])
    packed = np.sort(contexts(texts, depth) << np.uint64(16) | owner)
    held = packed >> np.uint64(16)
    first = np.concatenate([[True], held[1:] != held[:-1]])
    values = log10(held[first])[np.cumsum(first) - 1]
    return np.bincount((packed & low_bytes(2)).astype(np.int64), values, len(texts)).tolist()


class ContextTree:
    """Probability of a one for every frequent decision, all depths mixed.

    A tree that starts at depth ``first`` is a set of subtrees, each mixed by
    itself.  ``totals`` are the log probabilities of the subtrees that hang at
    the deepest decisions; what the tree above gives these is then in ``mixed``
    and ``left``: a decision with probability p in its subtree has mixed + left * p.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int,
                 first: int = 0, totals: np.ndarray | None = None):
        self.depth = depth
        order = np.argsort(keys)
        keys, zeros, ones = keys[order], zeros[order].astype(float), ones[order].astype(float)
        cuts = np.searchsorted(keys, np.arange(depth + 2, dtype=np.uint64) << np.uint64(56))
        level = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        self.keys = [keys[at] & low_bytes(7) for at in level]

        own = log_estimate(zeros, ones)
        rest_zeros, rest_ones, below = zeros.copy(), ones.copy(), np.zeros(len(keys))
        weight, parent = np.ones(len(keys)), [np.zeros(0, dtype=np.int64)] * (depth + 1)
        total = own.copy()
        if totals is not None:
            total[level[depth]] = totals[order][level[depth]]
        for d in range(depth - 1, first - 1, -1):
            here, deeper = level[d], level[d + 1]
            parent[d + 1] = up = np.searchsorted(self.keys[d], self.keys[d + 1] & low_bytes(d + 1))
            size = here.stop - here.start
            rest_zeros[here] -= np.bincount(up, zeros[deeper], size)
            rest_ones[here] -= np.bincount(up, ones[deeper], size)
            below[here] = np.bincount(up, total[deeper], size) + log_estimate(rest_zeros[here], rest_ones[here])
            total[here] = np.logaddexp(own[here], below[here]) - LOG_2
            weight[here] = np.exp(own[here] - LOG_2 - total[here])

        self.total, self.ones = total, []
        mixed, left = np.zeros(1), np.ones(1)
        for d in range(depth + 1):
            here, up = level[d], parent[d] if d > first else np.zeros(len(self.keys[d]), dtype=np.int64)
            single = next_one(zeros[here], ones[here])
            self.mixed, self.left = mixed[up], left[up]
            if d >= first:
                mixed, left = self.mixed + self.left * weight[here] * single, self.left * (1 - weight[here])
            seen = rest_zeros[here] + rest_ones[here] > 0
            self.ones.append(mixed + left * np.where(seen, next_one(rest_zeros[here], rest_ones[here]), single)
                             if d >= first else np.zeros(0))

    def log10(self, held: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each byte in its context, both as from ``contexts``."""
        return log10_bytes(self.keys, self.ones, held)

    def score(self, texts: list[bytes]) -> list[float]:
        """log10 probability of each text in plain form."""
        return score_texts(texts, self.depth, self.log10)


def parts_of(held: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model's table for each context, by its last ``NEAR`` + 1 bytes."""
    near = held >> np.uint64(8) & low_bytes(NEAR + 1)
    return ((near * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def by_part(held: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that ``held`` touches, and the places of its contexts."""
    part = parts_of(held, parts)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for places in np.split(order, cuts) if len(order) else ():
        yield int(part[places[0]]), places


def numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All numbers in a column of binary values, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def weigh_subtrees(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Mix the subtrees; the decisions of a subtree follow each other.

    Part -1 has what the tree above needs: zeros, ones, the subtree's total and
    its probability of a one, for each decision of depth ``NEAR`` or less.  The
    other parts have the probability of a one in the subtree.
    """
    for keys, zeros, ones in whole_groups(batches, subtree_of):
        order = np.argsort(keys)
        keys, zeros, ones = keys[order].view(np.uint64), zeros[order].astype(float), ones[order].astype(float)
        start, deeper = np.searchsorted(keys, np.array([NEAR, NEAR + 1], dtype=np.uint64) << np.uint64(56))
        tree = ContextTree(keys[start:], zeros[start:], ones[start:], DEPTH, first=NEAR)
        chances = np.concatenate([np.zeros(start), *tree.ones])
        totals = np.concatenate([np.zeros(start), tree.total])
        above = np.stack([x[:deeper] for x in (zeros, ones, totals, chances)], axis=1)
        found = [(-1, keys[:deeper].tobytes(), above.tobytes())]
        found += [(part, keys[deeper:][at].tobytes(), chances[deeper:][at].tobytes())
                  for part, at in by_part(keys[deeper:], parts)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["part", "keys", "chances"])


def learn_tree(texts: DataFrame, parts: int, text: str = "text") -> tuple[DataFrame, ContextTree]:
    """Fit the model to all ``texts``: the table of its subtrees in ``parts`` parts, and the tree above them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, counts = context_counts([plain(t) for t in utf8(batch.column(0))], DEPTH)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "count"])

    counts = texts.select(text).mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    subtree = F.col("key").bitwiseAND(int(low_bytes(NEAR + 1)))
    subtrees = materialize(
        counts.repartition(F.shiftright("key", 8)).sortWithinPartitions("key")
        .mapInArrow(frequent_decisions, "key long, zeros long, ones long")
        .repartition(subtree).sortWithinPartitions(subtree)
        .mapInArrow(lambda batches: weigh_subtrees(batches, parts), "part long, keys binary, chances binary"))
    above = subtrees.where("part = -1").toArrow()
    keys = numbers(above.column("keys"), "<u8")
    zeros, ones, totals, chances = numbers(above.column("chances"), "<f8").reshape(-1, 4).T
    top = ContextTree(keys, zeros, ones, NEAR, totals=totals)
    top.ones[NEAR] = top.mixed + top.left * chances[np.argsort(keys)][len(keys) - len(top.mixed):]
    return subtrees.where("part >= 0"), top


def distinct_contexts(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts with the ``DEPTH`` bytes before it, once and in order."""
    found = np.zeros(0, np.uint64)
    for shard in shards(texts, SHARD_BYTES):
        held = np.sort(contexts(shard, DEPTH))
        found = np.sort(np.concatenate([found, held[np.diff(held, prepend=~held[:1]) != 0]]))
        found = found[np.diff(found, prepend=~found[:1]) != 0]
    return found


def ask(texts: list[bytes], parts: int) -> list[list]:
    """Deal texts in plain form to shards: each text's shard and place, and what the shard holds and asks.

    The texts lie in pieces, each in the row of its first text, and the questions are
    dealt among all rows of the shard, since a row is copied whole at every step.
    """
    dealt = []
    for run in shards(texts, ASKING_BYTES):
        shard, held = uuid.uuid4().int >> 65, distinct_contexts(run)
        asks = [{"part": part, "held": held[at].tobytes()} for part, at in by_part(held, parts)]
        first = 0
        for piece in shards(run, SHARD_BYTES):
            joined = b"".join(piece)
            packed = pa.compress(joined, "zstd", asbytes=True), len(joined)
            dealt += [(shard, place, *(packed if place == first else (None, None)), asks[place::len(run)])
                      for place in range(first, first + len(piece))]
            first += len(piece)
    return [list(column) for column in zip(*dealt)] or [[]] * 5


def tree_scores(asking: DataFrame, subtrees: DataFrame, top: ContextTree, copies: int = 1) -> DataFrame:
    """(shard, place, score) of every text of the shards.

    ``asking`` has rows of each ``shard``: pieces of its ``texts`` in plain form,
    compressed, with their ``size`` and the ``place`` of the first text, and the
    contexts that it ``asks`` for in each part.
    Every shard asks for the frequent contexts, so the shards are dealt among
    ``copies`` of the table, and no part answers to more of them as texts are added.
    """
    sent = asking.sparkSession.sparkContext.broadcast(top)

    def answer(asks: pa.Table, nodes: pa.Table) -> pa.Table:
        above = sent.value
        keys, chances = numbers(nodes.column("keys"), "<u8"), numbers(nodes.column("chances"), "<f8")
        order = np.argsort(keys)
        keys, chances = keys[order], chances[order]
        up = np.searchsorted(above.keys[NEAR], keys & low_bytes(NEAR + 1))
        chances = above.mixed[up] + above.left[up] * chances
        cuts = np.searchsorted(keys, np.arange(NEAR + 1, DEPTH + 2, dtype=np.uint64) << np.uint64(56))
        levels = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        held, place = np.unique(numbers(asks.column("held"), "<u8"), return_inverse=True)
        logs = log10_bytes(above.keys + [keys[at] & low_bytes(7) for at in levels],
                           above.ones + [chances[at] for at in levels], held)[place]
        ends = np.cumsum([len(x) // 8 for x in asks.column("held").to_pylist()])
        return pa.table({"shard": asks.column("shard"), "held": asks.column("held"),
                         "logs": pa.array([x.tobytes() for x in np.split(logs, ends)[:-1]], pa.binary())})

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        held, logs = numbers(answers.column("held"), "<u8"), numbers(answers.column("logs"), "<f8")
        order = np.argsort(held)
        held, logs = held[order], logs[order]
        places, scores = [], []
        for first, packed, size in zip(*(texts.column(name) for name in ("place", "texts", "size"))):
            forms = pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True).splitlines(keepends=True)
            places += range(first.as_py(), first.as_py() + len(forms))
            scores += score_texts(forms, DEPTH, lambda wanted: logs[np.searchsorted(held, wanted)])
        return pa.table({"shard": pa.array([texts.column("shard")[0].as_py()] * len(scores), pa.int64()),
                         "place": pa.array(places, pa.int64()), "score": pa.array(scores, pa.float64())})

    asks = asking.select("shard", F.pmod("shard", F.lit(copies)).cast("int").alias("copy"), F.inline("asks"))
    nodes = subtrees.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = (asks.groupBy("part", "copy").cogroup(nodes.groupBy("part", "copy"))
               .applyInArrow(answer, "shard long, held binary, logs binary"))
    return (asking.where("texts is not null").select("shard", "place", "texts", "size").groupBy("shard").cogroup(answers.groupBy("shard"))
            .applyInArrow(add_up, "shard long, place long, score double"))


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, count) over all texts, with the end of each text as a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter({END: batch.num_rows} if batch.num_rows else {})
            for t in utf8(batch.column(0)):
                words.update(t.lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(words.values(), pa.int64())],
                                             names=["word", "count"])

    return (texts.select(text).mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """The words of the highest classes of counts, ``most`` at most; a class spans a ninth of its counts."""
    band = F.floor(8 * F.log2("count"))
    taken, least = 0, None
    for row in words.groupBy(band.alias("band")).agg(F.count("*").alias("words")).orderBy(F.desc("band")).collect():
        taken += row.words
        if taken > most:
            break
        least = row.band
    return words.where(band >= F.lit(least))


def score_documents(documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with models learned from those that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those in training texts), ``train_tokens``, ``base_score`` (word model) and
    ``score`` (context tree), both log10 probabilities, and ``bits_per_byte``.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.col(text).alias("body"))
    training = rows.where("not held_out").select("body")
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = 64 + size // PART_BYTES
    subtrees, top = learn_tree(training, parts, "body")
    words = materialize(word_counts(training, "body"))
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(words).select("word", F.log10(F.col("count") + 1)).toArrow()
    known = spark.sparkContext.broadcast(dict(zip(*(column.to_pylist() for column in frequent.columns), strict=True)))

    def score(texts: list[bytes]) -> list[list]:
        counts, sums, rare = [], [], []
        look_up = known.value.get
        for t in texts:
            tokens = [*t.lower().split(), END]
            logs = [look_up(token) for token in tokens]
            counts.append(len(tokens))
            sums.append(sum(filter(None, logs)))
            rare.append([token for token, log in zip(tokens, logs) if log is None])
        forms = [plain(t) for t in texts]
        return [counts, sums, rare, [len(f) for f in forms], *ask(forms, parts)]

    scored = materialize(map_texts(
        rows, "body", "n_tokens long, logs double, rare array<binary>, size long, shard long, place long, "
        "texts binary, texts_size long, asks array<struct<part: long, held: binary>>", score)
        .withColumn("row", F.monotonically_increasing_id()))
    asking = scored.select("shard", "place", "texts", F.col("texts_size").alias("size"), "asks")
    trees = tree_scores(asking, subtrees, top, 1 + size // COPY_BYTES)
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
                 .groupBy("row").agg(F.count("*").alias("rare_seen"),
                                     F.sum(F.log10(F.col("count") + 1)).alias("rare_logs")))

    def either(own: str, rare: str) -> Column:
        return F.col(own) + F.coalesce(rare, F.lit(0))

    return (scored.withColumn("seen", F.col("n_tokens") - F.size("rare")).drop("rare", "texts", "texts_size", "asks")
            .join(looked_up, "row", "left").join(trees, ["shard", "place"])
            .select(F.col("id").alias(doc_id), "held_out", "n_tokens", either("seen", "rare_seen").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (either("logs", "rare_logs") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
                    "score", (-F.col("score") * float(np.log2(10)) / F.col("size")).alias("bits_per_byte")))
