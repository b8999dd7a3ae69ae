"""Document operators against brute force on small tables with odd rows."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cardioscope.llm import (
    chunk_dedup,
    context_tree,
    decontamination,
    line_frequency,
    sharding,
    simhash,
    source_mixing,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, n_words string"


def made_up_text(seed: int, words: int) -> str:
    numbers = np.random.default_rng(seed).integers(0, 4000, words)
    return " ".join(f"w{n}" + ("." if n % 9 == 0 else "") for n in numbers)


def odd_rows():
    """Made-up documents: nulls, empty and blank texts, copies, a very long text, ties, a repeated row."""
    long = made_up_text(1, 30_000)
    rows = [(i, made_up_text(i, 80), f"s{i % 3}", "clash") for i in range(10, 40)]
    rows += [(1, None, "s1", None), (2, "", None, "x"), (3, " \t\n", "s2", "x"), (4, "One", None, "x"), (5, long, "s1", "x"),
             (6, long, "s2", "x"), (7, rows[0][1], "s0", "x"), (8, rows[0][1] + " more", "s0", "x"), (9, "Ünïcode  ß 漢字 " * 20, None, "x")]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_classes_equal_all_pairs(documents):
    prints = {}
    for i, text, *_ in odd_rows():
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0
    classes = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            classes[a] = min(classes[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_classes(documents).collect()}
    assert got == {i: (f"{prints[i]:016x}", classes[i]) for i in prints}
    kept = {r.doc_id for r in simhash.one_of_each_class(documents).collect()}
    assert kept == set(classes.values())


def test_simhash_classes_of_texts_that_share_an_id_or_have_none(spark):
    """Texts are linked by what they say: equal ids link nothing, and a text without id still links its neighbours."""
    def apart(a: str, b: str) -> int:
        return (simhash.fingerprint(a.encode()) ^ simhash.fingerprint(b.encode())).bit_count()

    first = made_up_text(60, 400)
    variants = [f"{first} {made_up_text(n, 6)}" for n in range(100, 400)]
    middle = next(text for text in variants if 0 < apart(first, text) <= 2)
    last = next(text for text in (f"{middle} {made_up_text(n, 12)}" for n in range(400, 2000))
                if 0 < apart(middle, text) <= 2 < apart(first, text))
    other = made_up_text(61, 400)
    rows = [(7, first), (None, middle), (2, last), (7, other)]
    classes = simhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {row.fingerprint: (row.doc_id, row.component_id) for row in classes}
    want = [(7, 2), (None, 2), (2, 2), (7, 7)]
    assert got == {f"{simhash.fingerprint(text.encode()) % 2**64:016x}": pair for (_, text), pair in zip(rows, want)}


def test_links_across_blocks(spark):
    """A chain of fingerprints that share a band, cut into many blocks, stays one class."""
    values = [sum(1 << (20 + b) for b in range(k)) for k in range(40)]
    distinct = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)],
                                     "fingerprint long, id long")
    from cardioscope.llm.components import connected_components

    roots = connected_components(simhash.fingerprint_links(distinct, 2, block=4)).collect()
    assert {r.node: r.root for r in roots} == dict.fromkeys(range(40), 0)


def test_benchmark_matches_equal_word_windows(spark, documents):
    items = [(1, " ".join(odd_rows()[0][1].split()[20:45])), (2, "one"), (3, None), (4, "?!"), (5, made_up_text(1, 30_000)[9000:9200]),
             (1, "another item with the same id as the first one, and with no match at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")  # the rule for A-Z alone
    for block_bytes in (1 << 20, 100):
        got = decontamination.benchmark_matches(documents, benchmark, block_bytes=block_bytes).collect()
        assert len(got) == len(odd_rows())
        for row in got:
            words, hit, found = split(lower(row.text)), set(), set()
            for item, text in items:
                own = split(lower(text))
                n = min(10, len(own))
                for a in range(len(own) - n + 1 if own else 0):
                    for b in range(len(words) - n + 1):
                        if words[b:b + n] == own[a:a + n]:
                            hit |= set(range(b, b + n))
                            found.add(str(item))
            assert int(row.n_words) == len(words)
            assert {m["item"] for m in row.matches} == found
            assert {w for m in row.matches for w in range(m.document_word, m.document_word + m.words)} == hit
    clean = decontamination.without_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(not r.matches for r in got)


def test_line_frequency_spares_copies(spark):
    """Footers and menus under many documents go, and what is little else; a page copied as often stays."""
    body = [made_up_text(i, 60) for i in range(30)]
    footer = "All rights   reserved 2024"
    page = made_up_text(99, 60) + "\n" + made_up_text(98, 60)
    menu = made_up_text(500, 72)
    rows = [(i, f"{b}\n{footer}", "h") for i, b in enumerate(body)] + [(100 + i, page, "h") for i in range(30)]
    articles = {200 + i: made_up_text(300 + i, 400) for i in range(30)}
    rows += [(i, f"{menu}\n{article}", "m") for i, article in articles.items()]
    rows += [(800 + i, f"{menu}\n{made_up_text(400 + i, 10)}", "m") for i in range(4)] + [(900, None, None), (901, "", "h"), (902, "a " * 80, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.keep_good_documents(documents).collect()}
    assert kept == {i: b for i, b in enumerate(body)} | {100 + i: page for i in range(30)} | articles


@pytest.mark.parametrize("n_lines", [5, 12])
def test_line_frequency_finds_furniture_of_many_lines(spark, n_lines):
    menu = "\n".join(made_up_text(600 + i, 10) for i in range(n_lines))
    rows = [(i, f"{menu}\n{made_up_text(700 + i, 100)}", "h") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_frequency.judge_documents(documents).select("removed_words", "kept").distinct().collect()
    assert [tuple(r) for r in judged] == [(10 * n_lines, n_lines == 5)]


def test_copies_do_not_shield_the_furniture_of_their_host(spark):
    footer = "All rights reserved"
    articles = {i: made_up_text(700 + i, 60) for i in range(30)}
    page = f"{made_up_text(99, 60)}\n{footer}"
    rows = [(i, f"{article}\n{footer}", "h") for i, article in articles.items()] + [(100 + i, page, "h") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.keep_good_documents(documents).collect()}
    assert kept == articles | {100 + i: made_up_text(99, 60) for i in range(60)}


def test_repeated_rows_change_no_verdict(spark):
    """A load that ran twice: 30 of 90 words are a footer, in each copy."""
    footer = made_up_text(50, 30)
    rows = [(i, f"{made_up_text(i, 60)}\n{footer}", "h") for i in range(40)] + [(3, made_up_text(77, 60), "h")]
    once = spark.createDataFrame(rows, "doc_id long, text string, source string")
    single, double = (sorted(map(tuple, line_frequency.judge_documents(table).select("doc_id", "n_words", "removed_words", "kept").collect()))
                      for table in (once, once.union(once)))
    assert double == sorted(single * 2) and all(kept for *_, kept in single) and (3, 60, 0, True) in single
    assert sorted(map(tuple, simhash.one_of_each_class(once.union(once)).collect())) == sorted(map(tuple, simhash.one_of_each_class(once).collect()))


def test_text_statistics():
    text = "a b c a b c\nx # é\nx # é\n \n".encode()
    assert line_frequency.text_statistics(text) == (12, 12, 2, 1, 12)
    assert line_frequency.text_statistics(b"") == (0, 0, 0, 0, 0)
    assert line_frequency.repeated_window_words("a b c d a b c".split()) == 6


def published_jump_hash(key: int, shards: int) -> int:
    shard, upcoming, key = -1, 0, key % 2**64
    while upcoming < shards:
        shard, key = upcoming, (key * 2862933555777941757 + 1) % 2**64
        upcoming = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_shards_follow_the_published_hash(spark, documents):
    keys = spark.range(-50, 2000).withColumnRenamed("id", "doc_id")
    for row in sharding.assign_shards(keys, 70).collect():
        assert (row.shard, row.grown_shard) == (published_jump_hash(row.doc_id, 70), published_jump_hash(row.doc_id, 71))
    rows, slots = sharding.shard_manifest(documents, 7).collect(), defaultdict(list)
    texts = {i: (t or "").encode() for i, t, *_ in odd_rows()}
    for row in rows:
        slots[row.shard].append(row.slot)
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id]) + 16, zlib.crc32(texts[row.doc_id]))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_mix_reaches_its_targets(spark):
    rows = [(i, made_up_text(i, 20 + i % 30), "big" if i % 3 else None if i % 2 else "small") for i in range(3000)]
    documents = spark.createDataFrame(rows + [(9000, None, "big"), (9001, "", "empty")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1), ("small", 9), (None, 2), ("empty", 5)], "source string, weight int")
    report, taken = source_mixing.mix_sources(documents, weights)
    report = report.join(documents.select("doc_id", "source"), "doc_id").collect()
    sizes, got, target = Counter(), Counter(), {}
    for r in report:
        sizes[r.source] += r["size"]
        got[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert r.copies <= 3
    total = sum(sizes.values())
    assert target["small"] == 3 * sizes["small"] and target["empty"] == 0  # full; the rest is shared 1 to 2
    assert math.isclose(target["big"], (total - target["small"]) / 3) and math.isclose(sum(target.values()), total)
    assert all(abs(got[s] - target[s]) <= 50 for s in sizes)
    assert taken.columns == documents.columns
    assert Counter(r.doc_id for r in taken.collect()) == Counter({r.doc_id: r.copies for r in report if r.copies})


def test_token_counts_equal_greedy_search(documents):
    pieces = ["▁w", "▁w1", "12", "123", "3", "4", "2345", "▁", "é", "▁漢", "字", "w", "1", "."]

    def greedy(word: str) -> int:
        count = at = 0
        while at < len(word):
            size = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
            count += 1 if size else len(word[at].encode())
            at += size or 1
        return count

    texts = {i: t for i, t, *_ in odd_rows()}
    for row in token_counts.count_tokens(documents, pieces).collect():
        words = (texts[row.doc_id] or "").encode().split()
        assert row.n_tokens == sum(greedy("▁" + w.decode()) for w in words)


def test_repeated_passages_are_cut_once(spark):
    passage = made_up_text(7, 60)
    rows = [(i, f"{made_up_text(100 + i, 40 + i)} {passage} {made_up_text(200 + i, 50)}") for i in range(5)]
    rows += [(10, made_up_text(300, 200)), (11, None), (12, ""), (13, "the " * 400), (14, made_up_text(301, 60) * 2)]
    got = {r.doc_id: r for r in chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {1, 2, 3, 4}
    for i, row in got.items():
        assert row.kept_in == [0] and row.text.startswith(made_up_text(100 + i, 40 + i)) and row.text.endswith(made_up_text(200 + i, 50))
        assert len(row.text) + row.removed_bytes == len(rows[i][1]) and row.removed_bytes > len(passage) / 2


def test_context_tree_is_a_distribution_and_predicts():
    texts = [context_tree.plain(made_up_text(i, 300).encode()) for i in range(40)]
    keys, counts = context_tree.context_counts(texts[:30], 3)
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "count"])
    parts = [list(map(np.concatenate, zip(*[[c.to_numpy() for c in b.columns] for b in context_tree.frequent_decisions(iter([batch]), 2)])))]
    tree = context_tree.ContextTree(parts[0][0].view(np.uint64), parts[0][1], parts[0][2], 3)
    for context in (b"w12", b"\n\n\n", b"zzz"):
        held = np.array([int.from_bytes(context, "big") << 8 | byte for byte in range(256)], dtype=np.uint64)
        assert math.isclose((10 ** tree.log10(held)).sum(), 1, abs_tol=1e-9)
    uniform = sum(map(len, texts[30:])) * math.log10(256)
    assert -sum(tree.score(texts[30:])) < uniform / 2
    assert tree.score([texts[31]]) == pytest.approx(tree.score(texts[30:33])[1:2])


def test_rows_are_weighed_in_pieces_that_never_cut_a_group():
    keys = np.sort(np.random.default_rng(5).choice([1, 2, 3, 900, 901, 40_000], 500, p=[.02, .6, .1, .1, .1, .08]))
    batches = [pa.RecordBatch.from_arrays([pa.array(part), pa.array(part * 2)], names=["key", "count"])
               for part in np.split(keys, [0, 7, 150, 151, 420])]
    pieces = list(context_tree.whole_groups(iter(batches), lambda held: held >> np.uint64(1), size=40))
    assert len(pieces) > 2
    assert np.concatenate([piece[0] for piece in pieces]).tolist() == keys.tolist()
    assert all((piece[1] == 2 * piece[0]).all() for piece in pieces)
    groups = [set((piece[0] >> 1).tolist()) for piece in pieces]
    assert sum(map(len, groups)) == len(set.union(*groups))
    assert list(context_tree.whole_groups(iter([]), context_tree.context_of)) == []


def test_scores_do_not_depend_on_copies_or_piece_sizes(spark, monkeypatch):
    documents = spark.createDataFrame([(i, made_up_text(i % 7, 60)) for i in range(40)], "doc_id long, text string")

    def scores():
        return {r.doc_id: r.score for r in context_tree.score_documents(documents, F.col("doc_id") % 5 == 0).collect()}

    whole = scores()
    monkeypatch.setattr(context_tree, "COPY_BYTES", 1 << 12)
    monkeypatch.setattr(context_tree, "ASKING_BYTES", 1 << 10)
    monkeypatch.setattr(context_tree, "SHARD_BYTES", 1 << 9)
    assert scores() == pytest.approx(whole, rel=1e-9)


def test_no_row_holds_all_texts_or_questions_of_its_shard(monkeypatch):
    monkeypatch.setattr(context_tree, "SHARD_BYTES", 1 << 10)
    forms = [context_tree.plain(made_up_text(i, 60).encode()) for i in range(40)]
    shard, place, texts, sizes, asks = context_tree.ask(forms, 8)
    assert len(set(shard)) == 1 and place == list(range(40))
    assert b"".join(pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(texts, sizes) if t) == b"".join(forms)
    assert max(n for n in sizes if n) < 1 << 11 and max(map(len, asks)) == 1
    asked = np.sort(np.concatenate([np.frombuffer(a["held"], "<u8") for own in asks for a in own]))
    assert (asked == context_tree.distinct_contexts(forms)).all()


def test_context_tree_keeps_rare_passages_of_large_corpora(spark):
    """Every decision met twice counts, however much other text there is."""
    passage = "Quartz jumbled vexing sphinx, kept by foxglove dwarves!"
    texts = [made_up_text(i, 3000) for i in range(100)] + [f"{made_up_text(200 + i, 5)} {passage}" for i in range(3)]
    rows = [(i, text) for i, text in enumerate([*texts, passage, made_up_text(300, 50)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in context_tree.score_documents(documents, F.col("doc_id") >= len(texts)).collect()}

    keys, counts = context_tree.context_counts([context_tree.plain(t.encode()) for t in texts], context_tree.DEPTH)
    batch = pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "count"])

    def in_memory(least: int) -> list[float]:
        kept = pa.Table.from_batches(context_tree.frequent_decisions(iter([batch]), least))
        keys, zeros, ones = (kept.column(i).to_numpy() for i in range(3))
        tree = context_tree.ContextTree(keys.view(np.uint64), zeros, ones, context_tree.DEPTH)
        return tree.score([context_tree.plain(text.encode()) for _, text in rows])

    assert [got[i] for i in range(len(rows))] == pytest.approx(in_memory(2), rel=1e-9)
    assert got[len(texts)] > 0.6 * in_memory(4)[len(texts)]


def test_scores_of_odd_rows(documents):
    rows = context_tree.score_documents(documents, F.col("doc_id") % 5 == 0).collect()
    texts = {i: (t or "").encode().lower().split() + [b"\n"] for i, t, *_ in odd_rows()}
    counts = Counter(w for i, t, *_ in odd_rows() if i % 5 for w in texts[i])
    n, v = counts.total(), len(counts)
    for r in rows:
        assert (r.n_tokens, r.train_tokens) == (len(texts[r.doc_id]), n)
        assert r.n_known == sum(w in counts for w in texts[r.doc_id]) and r.score < 0
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in texts[r.doc_id]), rel_tol=1e-9)


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    weights = spark.createDataFrame([], "source string, weight int")
    for result in (simhash.near_duplicate_classes(empty), simhash.one_of_each_class(empty), line_frequency.keep_good_documents(empty),
                   decontamination.benchmark_matches(empty, benchmark), sharding.shard_manifest(empty, 5),
                   *source_mixing.mix_sources(empty, weights), token_counts.count_tokens(empty, ["a"]),
                   chunk_dedup.remove_repeats(empty), context_tree.score_documents(empty, F.lit(False))):
        assert result.count() == 0
