"""Fast token ids and character offsets for byte-level BPE tokenizer files.

Such tokenizers never join a character with white space after it, so a text
can be cut before every run of white space and each part encoded by itself.
Parts are mostly words, which repeat: Arrow finds the different words of many
texts, and each worker process encodes a word once and then looks it up.  A new
word of letters alone goes straight to the tokenizer's model, since the steps
before it would leave such a word in one piece.  Texts with white space beyond
ASCII are encoded whole.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that a pattern may join with the ASCII kind.
UNUSUAL_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
PART = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: Texts without these have single spaces and line ends between their words.
RUNS = ("  ", " \n", "\n ", "\n\n", "\t", "\r", "\v", "\f")
#: Characters of parts remembered with offsets after which a worker starts afresh.
MEMORY = 10_000_000
#: Remembered parts after which a worker starts afresh, and the characters of the longest one.
PARTS, LONGEST = 1_300_000, 60
#: Marks that no such tokenizer joins with a letter before them.
MARKS = ".,;:!?*$#%&"
#: Letters before this one are told from marks and digits alike by Python and by tokenizers.
LETTERS_END = "\u0250"
#: A text on which a tokenizer must give the same ids by parts as in one go.
PROBE = "Word word, (word).\nWord's 12,5 word!\n\nWORD; é:\n\"word\"  word?\n\t{word}$$$\n#word &&& word... word!\n"


def _part(key: str) -> str:
    """The part of a text that a key stands for."""
    return " " + key if key[:1] not in ("\r", "\n") else key[1:] if key[0] == "\r" else key


class KnownParts(dict):
    """Ids of parts by their keys, as bytes; a part is encoded when it is first looked up."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer, self.model, first = tokenizer, tokenizer.model, tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        #: Whether a word of letters reaches the model in one piece, and how its letters are written there.
        self.direct = (tokenizer.normalizer is None and isinstance(first, ByteLevel) and first.use_regex
                       and not first.add_prefix_space and not any(t.content.strip().isalpha() for t in added))
        if self.direct:
            self.written = {c: first.pre_tokenize_str(chr(c))[0][0]
                            for c in (ord(" "), *range(128, ord(LETTERS_END))) if c == 32 or chr(c).isalpha()}
            self.space, self.line = self.written[32], self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str, before: str = "") -> bytes:
        ids = [t.id for t in self.model.tokenize(before + (word if word.isascii() else word.translate(self.written)))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, key: str) -> bytes:
        word = key.rstrip(MARKS)
        if len(word) < len(key) and word[-1:].isalpha() and word[-1] < LETTERS_END:
            # Its ids are those of the word, then of the marks; remembering these two leaves more room.
            return self[word] + self["\r" + key[len(word):]]
        if self.direct and key.isalpha() and (key.isascii() or max(key) < LETTERS_END):
            found = self._letters(key, self.space)
        elif self.direct and key[:1] == "\n" and key[1:].isalpha() and max(key) < LETTERS_END:
            found = self.line + self._letters(key[1:])
        else:
            found = self.whole(_part(key))
        if len(key) <= LONGEST:
            if len(self) >= PARTS:
                self.clear()
            self[key] = found
        return found


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, on request with offsets.

    A tokenizer that does join characters with white space after them gets
    whole texts.  Remembered parts go by keys: a word after a space is its own
    key, one after a line end keeps it, and any other part has a ``\\r`` before it.
    """

    def __init__(self, path: str, offsets: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.offsets = Tokenizer.from_file(path), offsets
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids[-1]
        self.known: dict = {} if offsets else KnownParts(self.tokenizer)
        self.size = 0
        self.by_parts = True
        if not all(np.array_equal(a, b) for a, b in zip(self._parts_of_probe(), self._whole(PROBE))):
            self.by_parts = False

    def _parts_of_probe(self):
        try:
            return self.encode([PROBE])[0]
        except (IndexError, KeyError, ValueError):  # its line ends are no tokens of their own
            return [None]

    def _whole(self, text: str):
        if not self.offsets:
            return self.known.whole(text)
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, "<u4"), np.array(found.offsets, np.int32).reshape(-1, 2)

    def _learn(self, new: set[str]) -> None:
        """Remember ids and offsets of new parts by their keys; those of one word
        are encoded as lines of one text."""
        keys, words = [], []
        for key in new:
            part = _part(key)
            if part[:1] > " " or part[:1] == " " and part[1:2] > " ":
                keys.append(key), words.append(part)
            else:
                self.known[key] = self._whole(part)
        for i in range(0, len(words), 500):
            found = self.tokenizer.encode("\n".join(words[i:i + 500]) + "\n", add_special_tokens=False)
            ids, spans = np.array(found.ids, "<u4"), np.array(found.offsets, np.int32).reshape(-1, 2)
            end = np.flatnonzero(ids == self.line)
            start = np.concatenate(([0], end[:-1] + 1))
            for key, s, e, b in zip(keys[i:i + 500], start.tolist(), end.tolist(), spans[start, 0]):
                self.known[key] = ids[s:e], spans[s:e] - b
        self.size += sum(map(len, new))

    def _spaced(self, text: str) -> bool:
        """Whether single spaces and line ends are all that parts the words of a text."""
        return self.by_parts and not UNUSUAL_SPACE.search(text) and not any(run in text for run in RUNS)

    def _joined(self, text: str) -> bytes:
        keys = self._keys(text)
        return self._whole(text) if keys is None else b"".join(map(self.known.__getitem__, keys))

    def _of_spaced(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of such texts; each different word of them is looked up once."""
        first = pa.array(["\r" + t for t in texts], pa.large_string())
        keys = pc.split_pattern(pc.replace_substring(first, "\n", " \n"), " ")
        each = keys.values.dictionary_encode()
        words = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([*map(self.known.__getitem__, words)], pa.large_binary()).take(each.indices)
        _, ends, raw = ids.buffers()
        at, raw = np.frombuffer(ends, np.int64)[keys.offsets.to_numpy()].tolist(), memoryview(raw or b"")
        yield from (bytes(raw[a:b]) for a, b in zip(at, at[1:]))

    def _keys(self, text: str) -> list[str] | None:
        """The keys of a text's parts; None if it must be encoded whole."""
        if not self.by_parts or UNUSUAL_SPACE.search(text):
            return None
        if any(run in text for run in RUNS):
            return [p[1:] if p[0] == " " and p[1:2] > " " else p if p[0] == "\n" and p[1:2] > " " else "\r" + p
                    for p in PART.findall(text)]
        keys = text.replace("\n", " \n").split(" ")
        keys[0] = "\r" + keys[0]
        return keys[keys[0] == "\r":]

    def encode(self, texts: list[str]) -> list:
        """For each text its ids as bytes, or with ``offsets`` an array of ids
        and one of first and last (exclusive) characters."""
        if not self.offsets:
            spaced = [self._spaced(t) for t in texts]
            ids = self._of_spaced([t for t, s in zip(texts, spaced) if s])
            return [next(ids) if s else self._joined(t) for t, s in zip(texts, spaced)]
        cut = [self._keys(t) for t in texts]
        if self.size > MEMORY:
            self.known, self.size = {}, 0
        known = self.known
        new = set().union(*filter(None, cut)).difference(known)
        if new:
            self._learn(new)
        out = []
        for t, keys in zip(texts, cut):
            if not keys:
                out.append(self._whole(t))
                continue
            found = [known[key] for key in keys]
            # Only a key after a space is shorter than its part, and only one with a mark longer.
            width = [len(key) + (key[:1] not in ("\r", "\n")) - (key[:1] == "\r") for key in keys]
            base = np.cumsum([0, *width[:-1]])
            count = [len(x[0]) for x in found]
            out.append((np.concatenate([x[0] for x in found]),
                        np.concatenate([x[1] for x in found]) + np.repeat(base, count)[:, None]))
        return out


def text_slices(batch: pa.RecordBatch, column: int = 1, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``size`` bytes of text, or one longer text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(total, size + (total[at - 1] if at else 0), "right")))
        yield batch.slice(at, end - at)
        at = end


@lru_cache(maxsize=2)
def text_encoder(path: str, offsets: bool = False) -> TextEncoder:
    """The encoder of this worker process."""
    return TextEncoder(path, offsets)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
