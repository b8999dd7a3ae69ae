"""Count the tokens of texts by greedy longest match, without building the tokens.

A word, with a mark before it, is cut from the left into the longest pieces of
a vocabulary.  The pieces form a trie.  Where a word leaves the trie, a
failure link leads to the place of what is still uncut, and a stored number
tells how many pieces were cut off on the way, so each character is read once
(the linear-time method of Song et al., 2021).  A character that no piece
covers costs one token for each of its UTF-8 bytes.

Defined results: a null, empty or blank text has no words and no tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from cardioscope.llm.texts import map_texts

#: Stands before each word in the vocabulary's pieces.
WORD_MARK = "▁"
#: Lengths of distinct words that a task remembers at once.
REMEMBERED_WORDS = 1 << 19


def vocabulary(path: str | None = None) -> list[str]:
    """The text pieces of a SentencePiece model file.

    Without a path, that of ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Trie of the vocabulary with failure links; place 0 is its root."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        cost = {0: 0}
        # Each character of a piece gets a place of its own, so that a cut can always go on.
        for piece in sorted({*"".join(pieces)}) + pieces:
            place = 0
            for char in piece:
                place = self.next[place].setdefault(char, len(self.next))
                if place == len(self.next):
                    self.next.append({})
            cost[place] = 1
        own = set(pieces)
        cost |= {place: len(char.encode()) for char, place in self.next[0].items() if char not in own}
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        places = [(place, 0, char) for char, place in self.next[0].items()]
        for place, before, char in places:  # grows while it is read: shorter texts first
            if place in cost:
                self.popped[place] = cost[place]
            else:
                count, rest = self.popped[before], self.link[before]
                while char not in self.next[rest]:
                    count += self.popped[rest]
                    rest = self.link[rest]
                self.link[place], self.popped[place] = self.next[rest][char], count
            places += [(deeper, place, c) for c, deeper in self.next[place].items()]

    def count(self, word: str) -> int:
        """Number of pieces in ``word``."""
        place = total = 0
        for char in word:
            while place and char not in self.next[place]:
                total += self.popped[place]
                place = self.link[place]
            if char in self.next[place]:
                place = self.next[place][char]
            else:
                total += len(char.encode())
        while place:
            total += self.popped[place]
            place = self.link[place]
        return total


class WordLengths(dict):
    """Token counts of the words met so far; forgets all of them when there are too many."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = length = self.counter.count(WORD_MARK + word.decode("utf-8", "replace"))
        return length


def count_tokens(documents: DataFrame, pieces: list[str], text: str = "text") -> DataFrame:
    """``documents`` without the text but with ``n_bytes``, ``n_words`` and ``n_tokens``."""
    counter = documents.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def count(texts: list[bytes]) -> list[list]:
        lengths = WordLengths(counter.value)
        words = [t.split() for t in texts]
        return [[len(t) for t in texts], [len(w) for w in words], [sum(map(lengths.__getitem__, w)) for w in words]]

    return map_texts(documents, text,
                     "n_bytes long, n_words long, n_tokens long", count)
