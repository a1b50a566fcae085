"""Subword ids of whole texts with a public tokenizer file, encoded one distinct word at a time.

Both supported kinds of tokenizer (byte-level pieces that carry the space
before a word, and pieces with word ends that drop white space) never merge
across a space that is followed by a visible character.  A text can be cut
there, and most of its words have been encoded before.  A line end before a
visible character is a part of its own, so texts are cut before it too.  Where
white space is dropped, every space and line end is such a place.  Texts that
contain one of the file's added tokens, such as an end mark, are left to the
tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_CACHED = 1_000_000
LONGEST_CACHED = 48
# Texts are cut into words together while they have about this many characters.
PART = 1 << 21

# After letters, a run of these is one part to the tokenizer; an apostrophe can belong to the letters after it.
MARKS = string.punctuation.replace("'", "")

# White space that is not a single character before a visible one.
WIDE = re.compile(r"[ \n](?!\S)")
CUT = re.compile(r" (?=\S)|(?=\n\S)")
BORDER = "\0"

_encoders: dict[str, "WordEncoder"] = {}


class Letters(dict):
    """How the tokenizer writes single characters, filled as they appear."""

    def __init__(self, pre_tokenizer):
        super().__init__()
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        # A normalized token can be spelled in other ways, so then every text is left to the tokenizer.
        self.added = [""] if any(token.normalized for token in added) else [token.content for token in added]
        # A byte-level piece carries its space; word-end pieces do not see it.
        self.lead = " " if "ByteLevel" in _kinds(json.loads(self.tokenizer.to_str())["pre_tokenizer"]) \
            and self.tokenizer.encode(" a", add_special_tokens=False).ids \
            != self.tokenizer.encode("a", add_special_tokens=False).ids else ""
        # Up to this letter, the normalizer does no more than lower-case.
        normalizer = self.tokenizer.normalizer
        self.last_plain = "ÿ" if normalizer and all(normalizer.normalize_str(c) == c.lower() for c in map(chr, range(128, 256)) if c.isalpha()) else "z"
        self.letters = Letters(self.tokenizer.pre_tokenizer)
        # The same model for words written in its letters already, with spaces between them.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = CharDelimiterSplit(" ")
        # Ids that only a word's first piece has or, without a lead, only its last one.
        suffix, space, line = self.tokenizer.model.end_of_word_suffix, self.letters[ord(" ")], self.letters[ord("\n")]
        vocabulary = self.tokenizer.get_vocab()
        self.at_border = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.at_border[[held for piece, held in vocabulary.items()
                        if (piece == line or piece.startswith(space) if self.lead else piece.endswith(suffix))]] = True
        # Words that are met again move from the older half of the memory to the newer one.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word with the space or line end before it.

        A word of letters is one part to the tokenizer, and so are the marks
        after it.  Such words go through its model together; only others need
        its splitting pattern.
        """
        steps, letters, marks = self.tokenizer, self.letters, {"": b""}
        normalize = steps.normalizer.normalize_str if steps.normalizer else str
        split, tokenize = steps.pre_tokenizer.pre_tokenize_str, steps.model.tokenize
        last_plain = self.last_plain if steps.normalizer else ""
        space, line = self.lead and letters[ord(" ")], letters[ord("\n")] + " "
        found, plain, places = [], [], []
        for word in words:
            after_line = word[:1] == "\n"
            body = word[1:] if after_line else word
            core = body.rstrip(MARKS)
            written = "" if not core.isalpha() else core.lower() if max(core) <= last_plain else normalize(core)
            # Lower-casing can part a letter from its mark.
            if written.isalpha():
                plain.append((line if after_line else space) + (written if written.isascii() else written.translate(letters)))
                places.append(len(found))
                after = body[len(core):]
                if after not in marks:
                    marks[after] = self._whole(after)
                found.append(marks[after])
            else:
                text = normalize(word if after_line else self.lead + word)
                found.append(array("I", [token.id for part, _ in split(text) for token in tokenize(part)]).tobytes())
        if plain:
            ids = np.array(self.merger.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
            borders = (4 * np.flatnonzero(self.at_border[ids])).tolist()
            borders = [*borders, 4 * len(ids)] if self.lead else [0, *(end + 4 for end in borders)]
            ids = ids.tobytes()
            for place, start, end in zip(places, borders[:-1], borders[1:], strict=True):
                found[place] = ids[start:end] + found[place]
        return found

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text, as the tokenizer gives them without adding any; nulls are empty."""
        texts = [text or "" for text in texts]
        whole = {at: self._whole(text) for at, text in enumerate(texts)
                 if text and (any(token in text for token in self.added) or self.lead and (text[0].isspace() or BORDER in text))}
        out = [ids for part in _parts(["" if at in whole else text for at, text in enumerate(texts)]) for ids in self._encode_words(part)]
        for at, ids in whole.items():
            out[at] = ids
        return out

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that start with a visible character, if white space counts; each distinct word is looked up once."""
        if self.lead:
            # The line end before each text keeps its first word from getting a space; its id is left out again.
            texts = ["\n" + (CUT.sub(lambda cut: BORDER, text) if WIDE.search(text) else text.replace(" ", BORDER).replace("\n", BORDER + "\n"))
                     for text in texts]
        else:
            texts = [text.replace("\n", " ") for text in texts]
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), BORDER if self.lead else " ")
        borders, coded = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        words, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()

        known, older = self.known, self.older
        held = list(map(known.get, words))
        missed = [place for place, ids in enumerate(held) if ids is None]
        new = []
        for place in missed:
            word = words[place]
            ids = older.get(word)
            if ids is None:
                new.append(place)
            else:
                held[place] = known[word] = ids
        for place, ids in zip(new, self._ids([words[place] for place in new])):
            held[place] = ids
            if len(words[place]) <= LONGEST_CACHED:
                known[words[place]] = ids
        if len(known) > MOST_CACHED // 2:
            self.known, self.older = {}, known

        sizes = np.fromiter(map(len, held), dtype=np.int64, count=len(held)) // 4
        starts, sizes = (np.cumsum(sizes) - sizes)[at], sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts - before[:-1], sizes)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(held), "<u4").take(places).tobytes()
        ends, skipped = (4 * before[borders]).tolist(), 4 if self.lead else 0
        return [ids[start + skipped:end] for start, end in zip(ends[:-1], ends[1:])]


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Lists of texts with about ``PART`` characters each; a longer text stands alone."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > PART:
            yield texts[start:at]
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def _kinds(part: dict | None) -> set[str]:
    if not part:
        return set()
    return {part["type"]}.union(*(_kinds(inner) for inner in part.get("pretokenizers", [])))


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def forget_words() -> None:
    """Free what encoders of this Python process remember, for work that encodes no more texts."""
    _encoders.clear()
