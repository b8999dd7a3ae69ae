"""Quality rules from the text itself and from lines that a host repeats.

A line that stands in many documents of one host is furniture (menus,
licences, footers), not content.  Lines are normalised and hashed, distinct
documents are counted per host and line, lines above the limit are removed,
and documents that lose most of their words that way are rejected.

Copies of a document say nothing about its lines, so near-duplicates, as SimHash
finds them, count as one document.  A page that was copied a thousand times keeps
its lines; a footer or a menu under a thousand different articles goes, however
many lines it has.

Defined results: a null or empty text has no words and fails the base rule; a
null host is a host of its own; a row that is repeated gets the verdict that it
would get alone, and rows that share an id are judged each by its own text; a
row without id keeps its lines.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.llm.components import connected_components
from cardioscope.llm.simhash import fingerprint, fingerprint_links
from cardioscope.llm.texts import map_texts
from cardioscope.session import materialize

#: A line in more distinct documents of a host than this is removed.
MAX_DOCUMENTS = 20
#: Documents that keep a smaller share of their words are rejected.
MIN_KEPT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = b"#*$%&|<>"
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
LINES = "fingerprint long, lines array<struct<line: long, words: long>>"


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a line without case, spacing and digits."""
    normal = b" ".join(line.lower().translate(DIGITS_TO_ZERO).split())
    return xxhash.xxh64_intdigest(normal) - (1 << 63)


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(end, start)
            end = start + size
    return covered


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, words in repeated windows."""
    words = text.split()
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(word_bytes.decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def hashed_lines(text: bytes) -> list[dict]:
    """Each distinct line with a word: its hash and its words in all."""
    words: Counter = Counter()
    for line in text.split(b"\n"):
        if n := len(line.split()):
            words[line_hash(line)] += n
    return [{"line": line, "words": n} for line, n in words.items()]


def describe(texts: list[bytes]) -> list[list]:
    return [*map(list, zip(*map(text_statistics, texts), strict=True)),
            [fingerprint(t) for t in texts], [hashed_lines(t) for t in texts]]


def lines_of_classes(described: DataFrame) -> DataFrame:
    """(host, line, class) of every line; near-duplicate documents share a ``class``."""
    distinct = materialize(described.select("fingerprint", F.col("fingerprint").alias("id")).distinct())
    classes = materialize(connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint"))
    return (described.select("fingerprint", "host", "lines.line").join(classes, "fingerprint", "left")
            .select("host", F.explode("line").alias("line"), F.coalesce("root", "fingerprint").alias("class")))


def frequent_lines(lines: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line) of the lines that stand in more than ``max_documents`` distinct documents of a host.

    Rows are combined before each shuffle, so a line in every document costs no task more.
    """
    return (lines.select("host", "line", "class").distinct().groupBy("host", "line").count()
            .where(F.col("count") > max_documents).select("host", "line"))


def judge_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    max_documents: int = MAX_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """One row per document: text statistics, the lines to remove, and the verdict.

    Columns: the id, the five statistics, ``base_failed``, ``kept``,
    ``removed_words``, ``removed_lines`` (hashes as from ``line_hash``) and
    ``text_hash``, which tells rows apart that share an id.
    """
    described = materialize(map_texts(
        documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body"),
                         F.coalesce(F.concat(F.lit("="), host), F.lit("")).alias("host")),
        "body", f"{STATISTICS}, {LINES}", describe))
    lines = described.select("id", "text_hash", "host", F.inline("lines"))
    frequent = materialize(frequent_lines(lines_of_classes(described), max_documents))
    removed = (lines.join(frequent, ["host", "line"]).select("id", "text_hash", "line", "words").distinct()
               .groupBy("id", "text_hash").agg(F.collect_set("line").alias("removed_lines"),
                                  F.sum("words").alias("removed_words")))
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n)
    lost = F.coalesce("removed_words", F.lit(0))
    return (described.drop("host", "lines", "fingerprint").join(removed, ["id", "text_hash"], "left")
            .withColumns({"base_failed": failed, "removed_words": lost,
                          "kept": ~failed & (n - lost >= min_kept_share * n)})
            .select(F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "removed_words", "removed_lines", "text_hash"))


def without_lines(text: str, removed: set[int]) -> str:
    """``text`` without the lines whose hash is in ``removed``; blank lines stay."""
    lines = ((line, line.encode()) for line in text.split("\n"))
    return "\n".join(line for line, raw in lines if not raw.strip() or line_hash(raw) not in removed)


def keep_good_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that pass, columns unchanged, their texts without the removed lines."""
    verdicts = (judge_documents(documents, doc_id, text, **options).where("kept")
                .select(F.col(doc_id).alias("judged_id"), F.col("text_hash").alias("judged_hash"), "removed_lines")
                .dropDuplicates(["judged_id", "judged_hash"]))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_lines(t, set(r)) for t, r in zip(texts, removed, strict=True)],
                         dtype=object)

    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("judged_id")) & (F.col("text_hash") == F.col("judged_hash"))
    return (rows.join(verdicts, same).select("row.*", "removed_lines")
            .withColumn(text, clean(text, "removed_lines")).select(documents.columns))
