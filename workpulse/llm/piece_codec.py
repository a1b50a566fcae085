"""Texts as SentencePiece ids, and back.

All pieces lie in one Aho-Corasick automaton over bytes.  Reading a word byte
by byte, its state knows every piece that ends there: the longest by the state
itself, shorter ones along the output links.  Each of them may improve the
best score up to this position, so one pass finds the best segmentation.  Many
words take each step together, as arrays.

The scores of a unigram model are added up.  Those of a byte-pair model are an
order of joining: there, a piece may follow another only if joining would not
cross the border between them, and one segmentation is left.
"""

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
TEXTS_AT_ONCE = 1024
WORDS_AT_ONCE = 20_000
MOST_CACHED = 800_000
# Longer words are cut between letters that stand together in no piece.
LONG_WORD = 64
# A byte without a piece costs more than any piece.
BYTE_COST = 1e10

WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

_loaded: dict[tuple, object] = {}


class PieceCodec:
    """The automaton of a SentencePiece model file that has a piece for every byte."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        self.is_byte = np.zeros(len(ids), dtype=bool)
        self.is_byte[self.byte_ids] = True
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.written = {i: model.id_to_piece(i).encode() for i in normal}
        self.written |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.known: dict[str, bytes] = {}
        scores = {i: model.get_score(i) for i in normal}
        self.joins = all(score.is_integer() for score in scores.values())
        if self.joins:
            self._order_joins({model.id_to_piece(i): i for i in normal}, scores)
            scores = {i: 0.0 for i in normal if self.rank[i] < 0 or self.left[i] >= 0}
        self._build({self.written[i]: (i, score) for i, score in scores.items()})

    def _order_joins(self, pieces: dict[str, int], scores: dict[int, float]) -> None:
        """When each piece is joined, from which two, and what any two neighbours give."""
        count = max(pieces.values()) + 1
        self.rank = np.full(count, -1, dtype=np.int64)
        self.left, self.right = np.full((2, count), -1, dtype=np.int32)
        self.inner = {piece[at:at + 2] for piece in pieces for at in range(len(piece) - 1)}
        ways: dict[int, list[tuple[int, int, int]]] = {}
        for piece, i in pieces.items():
            if len(piece) > 1:
                self.rank[i] = -int(scores[i])
                for at in range(1, len(piece)):
                    if piece[:at] in pieces and piece[at:] in pieces:
                        ways.setdefault(len(piece), []).append((pieces[piece[:at]], pieces[piece[at:]], i))
        left, right, whole = np.array([way for of in ways.values() for way in of]).reshape(-1, 3).T
        keys = left * count + right
        order = np.argsort(keys)
        self.neighbours, self.joined_at = keys[order], self.rank[whole[order]]
        for length in sorted(ways):
            left, right, whole = np.array(ways[length]).T
            last = self._apart(left, right, self.rank[whole])
            self.left[whole[last]], self.right[whole[last]] = left[last], right[last]

    def _apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether joining, up to a rank, leaves the border between each two pieces alone.

        Both pieces are taken apart again, latest join first.  What stands at
        the border in the meantime must not be joined before it changes; of
        equal ranks the leftmost comes first.
        """
        apart, rows = np.ones(len(left), dtype=bool), np.arange(len(left))
        until = np.full(len(left), np.iinfo(np.int64).max) if until is None else until
        while len(rows):
            key = left * np.int64(len(self.rank)) + right
            at = np.minimum(np.searchsorted(self.neighbours, key), len(self.neighbours) - 1)
            crossed = (self.neighbours[at] == key) & (self.joined_at[at] < until)
            apart[rows[crossed]] = False
            later, earlier = self.rank[left], self.rank[right]
            go_on = ~crossed & ((later >= 0) | (earlier >= 0))
            rows, left, right, later, earlier = (values[go_on] for values in (rows, left, right, later, earlier))
            undo = later > earlier
            until = np.where(undo, later, earlier + 1)
            left, right = np.where(undo, self.right[left], left), np.where(undo, right, self.left[right])
        return apart

    def _build(self, pieces: dict[bytes, tuple[int, float]]) -> None:
        """Trie by depth, each level's missing steps and output links taken from shorter suffixes."""
        states = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        count = len(states)
        self.step = np.zeros((count, 256), dtype=np.uint16 if count < 1 << 16 else np.int32)
        self.piece = np.full(count, -1, dtype=np.int32)
        self.score = np.zeros(count)
        self.length = np.zeros(count, dtype=np.int32)
        self.link = np.zeros(count, dtype=np.int32)
        for text, (i, score) in pieces.items():
            state = states[text]
            self.piece[state], self.score[state], self.length[state] = i, score, len(text)
        levels: dict[int, list[tuple[int, int, int]]] = {}
        for text, state in states.items():
            if text:
                levels.setdefault(len(text), []).append((states[text[:-1]], text[-1], state))
        suffix = np.zeros(count, dtype=np.int32)
        parent, byte, state = map(np.array, zip(*levels[1]))
        self.step[0, byte] = state
        for depth in sorted(levels):
            parent, byte, state = map(np.array, zip(*levels[depth]))
            if depth > 1:
                suffix[state] = self.step[suffix[parent], byte]
            self.link[state] = np.where(self.piece[suffix[state]] >= 0, suffix[state], self.link[suffix[state]])
            self.step[state] = self.step[suffix[state]]
            if depth + 1 in levels:
                parent, byte, child = map(np.array, zip(*levels[depth + 1]))
                self.step[parent, byte] = child

    def _segment(self, texts: list[bytes]) -> list[bytes]:
        """Best segmentation of each byte string; all take a step at a time."""
        lengths = np.array([len(text) for text in texts])
        longest, rows = int(lengths.max()), np.arange(len(texts))
        data = np.frombuffer(b"".join(text.ljust(longest, b"\0") for text in texts), np.uint8).reshape(-1, longest)
        best = np.zeros((longest + 1, len(texts)))
        chosen, size = np.zeros((2, longest + 1, len(texts)), dtype=np.int32)
        state = np.zeros(len(texts), dtype=np.int32)
        for at in range(longest):
            state = self.step[state, data[:, at]]
            best[at + 1], chosen[at + 1], size[at + 1] = best[at] - BYTE_COST, self.byte_ids[data[:, at]], 1
            ending = np.where(self.piece[state] >= 0, state, self.link[state])
            row = np.flatnonzero(ending)
            while len(row):
                end = ending[row]
                before = at + 1 - self.length[end]
                score = best[before, row] + self.score[end]
                better = score > best[at + 1, row]
                if self.joins:
                    # Nothing is joined with the start or with single bytes.
                    pair = np.flatnonzero(better & (before > 0))
                    previous = chosen[before[pair], row[pair]]
                    known = ~self.is_byte[previous]
                    better[pair[known]] = self._apart(previous[known], self.piece[end[pair[known]]])
                of, end_better = row[better], end[better]
                best[at + 1, of], chosen[at + 1, of], size[at + 1, of] = score[better], self.piece[end_better], self.length[end_better]
                ending[row] = self.link[end]
                row = row[ending[row] > 0]
        found, left = [], lengths.copy()
        while left.any():
            found.append(np.where(left > 0, chosen[left, rows], -1))
            left = left - np.where(left > 0, size[left, rows], 0)
        ids = np.array(found[::-1], dtype=np.int32).T
        return [row[row >= 0].astype("<u4").tobytes() for row in ids]

    def _learn(self, new: set[str]) -> None:
        long = {word: self._cut(word) for word in new if len(word) > LONG_WORD} if self.joins else {}
        words = sorted(new.difference(long).union(*long.values()), key=len)
        start = 0
        while start < len(words):
            # Longer words in smaller groups: the tables of a group hold every position.
            end = start + max(1, min(WORDS_AT_ONCE, 400_000 // max(len(words[min(start + WORDS_AT_ONCE, len(words)) - 1]), 1)))
            self.known.update(zip(words[start:end], self._segment([word.encode() for word in words[start:end]])))
            start = end
        for word, parts in long.items():
            self.known[word] = b"".join([self.known[part] for part in parts])

    def _cut(self, word: str) -> list[str]:
        """Parts of a word that no piece crosses."""
        borders = [0, *[at for at in range(1, len(word)) if word[at - 1:at + 1] not in self.inner], len(word)]
        return [word[start:end] for start, end in zip(borders, borders[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        cut = [WORD.findall(f" {text}".replace(" ", SPACE)) if text else [] for text in texts]
        self._learn(set().union(*cut).difference(self.known))
        found = [None if text is None else b"".join([self.known[word] for word in words]) for text, words in zip(texts, cut)]
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        return found


class PieceText:
    """What each id of a SentencePiece model file stands for."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.spoken = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
                       for i in range(model.get_piece_size())]

    def decode(self, ids: bytes) -> str:
        """The text of an id sequence."""
        return b"".join([self.spoken[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(errors="replace")[1:]


def loaded(kind: type, path: str):
    """The codec or texts of a model file, built once in each Python process."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids`` to ``docs(text)``: none for an empty text, null for a null one."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([one for first in range(0, len(texts), TEXTS_AT_ONCE) for one in loaded(PieceCodec, model).encode(texts[first:first + TEXTS_AT_ONCE].to_pylist())], pa.binary())

    return docs.withColumn("ids", ids("text"))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``: the text that ``ids`` came from, with a space for every ``▁``."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([None if one is None else loaded(PieceText, model).decode(one) for one in ids.to_pylist()], pa.string())

    return encoded.withColumn("decoded", texts("ids"))


def round_trips(docs: DataFrame, model: str) -> DataFrame:
    """Replace ``text`` by what its ids say: ``n_ids``, ``ids_digest`` (SHA-256 of the ids in decimal, spaces between) and ``text``.

    Null texts give nulls.  Both ways run in one Python process for each task.
    """

    @F.arrow_udf("struct<n_ids: bigint, ids_digest: string, text: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, texts_of = loaded(PieceCodec, model), loaded(PieceText, model)
        for texts in batches:
            counts, digests, decoded = [], [], []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                for ids in codec.encode(texts[first:first + TEXTS_AT_ONCE].to_pylist()):
                    numbers = None if ids is None else np.frombuffer(ids, "<u4").tolist()
                    counts.append(None if ids is None else len(numbers))
                    digests.append(None if ids is None else sha256(" ".join(map(str, numbers)).encode()).hexdigest())
                    decoded.append(None if ids is None else texts_of.decode(ids))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                                             names=["n_ids", "ids_digest", "text"])

    return docs.withColumn("coded", coded("text")).drop("text").select("*", "coded.*").drop("coded")
