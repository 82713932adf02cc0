"""Token ids of whole texts for a lower-casing word-level BPE tokenizer file.

The tokenizer drops white space, so a text's ids are those of its words in
turn.  Each distinct word is normalised, split and merged once per worker, many
words at a time; the ids are those that the ``tokenizers`` library gives.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np

from rivulet.llm.merging import MergeTable, merge_all, spread

_SPACE, _LETTER, _DIGIT, _OTHER = 1, 2, 3, 4
_KEPT = 100_000            # words met of late that a Python worker remembers, beside as many older ones
_LONGEST = 2_000           # bytes; a longer word goes to the library, which merges with a heap
_BATCH_SYMBOLS = 500_000
_WHITE_SPACE = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000}


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordModel:
    """What a tokenizer file says, as small arrays that go to every worker.

    Workers then need neither the parsed file nor, for all but the oddest words,
    the library; either takes them as much memory as all else together.
    """

    def __init__(self, file: str):
        self.file = file
        spec = json.loads(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not suffix:
            raise ValueError("not a lower-casing word-level BPE tokenizer")
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in pairs], np.int32)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]

    def __eq__(self, other: object) -> bool:
        return isinstance(other, WordModel) and self.file == other.file

    def __hash__(self) -> int:
        return hash(self.file)


class WordTokenizer:
    """Ids of single words; equal to the library's for the same file."""

    def __init__(self, model: WordModel):
        self.file, self.inner, self.last, self.special = model.file, model.inner, model.last, model.special
        left, right, merged = model.merges.T
        self.table = MergeTable(left, right, range(len(merged)), merged)
        self.kinds = np.zeros(0x110000, np.uint8)
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.file)

    def ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        found: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        odd = set(np.flatnonzero(sizes > _LONGEST).tolist())
        together = b"\n".join(words)
        if any(s in together for s in self.special):
            odd.update(i for i, w in enumerate(words) if any(s in w for s in self.special))
        for i in odd:
            ids = self.library.encode(words[i].decode(), add_special_tokens=False).ids
            found[i] = np.array(ids, "<u4").tobytes()
        plain = [i for i in range(len(words)) if i not in odd] if odd else range(len(words))
        for start, stop in spread(sizes[plain], _BATCH_SYMBOLS):
            rows = plain[start:stop]
            for i, ids in zip(rows, self._merged([words[i] for i in rows]), strict=True):
                found[i] = ids
        return found

    def _merged(self, words: list[bytes]) -> list[bytes]:
        text = unicodedata.normalize("NFC", b"\n".join(words).decode())
        # A final sigma is lower-cased like any other, letter by letter.
        text = text.replace("Σ", "σ").lower()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self._kinds(codes)
        starts = self._starts(codes, kinds)
        width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        inside = np.repeat(kinds != _SPACE, width)
        data = np.frombuffer(text.encode(), np.uint8)[inside]
        word_of = np.cumsum(codes == 10)
        part_of = np.cumsum(starts) - 1
        letters = kinds != _SPACE
        sizes = np.bincount(part_of[letters], width[letters]).astype(np.int64)
        ends = np.cumsum(sizes)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        ids, lengths = merge_all(symbols, sizes, self.table)
        per_word = np.bincount(word_of[starts], lengths, len(words)).astype(np.int64)
        buffer = ids.astype("<u4").tobytes()
        to = (np.cumsum(per_word) * 4).tolist()
        return [buffer[a:b] for a, b in zip([0, *to], to, strict=False)]

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.kinds[codes]
        if not kinds.all():
            for code in np.unique(codes[kinds == 0]).tolist():
                general = unicodedata.category(chr(code))[0]
                self.kinds[code] = (_SPACE if code in _WHITE_SPACE else
                                    {"L": _LETTER, "N": _DIGIT}.get(general, _OTHER))
            kinds = self.kinds[codes]
        return kinds

    @staticmethod
    def _starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Where a part begins: a run of letters, one digit, a run of signs, or 's 't 're 've 'm 'll 'd."""
        starts = (kinds != np.r_[0, kinds[:-1]]) | (kinds == _DIGIT)
        padded = np.r_[codes, 0, 0]
        mark = np.flatnonzero(starts & (codes == ord("'")))
        one, two = padded[mark + 1], padded[mark + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
        double |= (one == ord("l")) & (two == ord("l"))
        for at, size in ((mark[single], 1), (mark[double], 2)):
            starts[at + 1] = False
            after = at + 1 + size
            after = after[after < len(codes)]
            starts[after[kinds[after] == _LETTER]] = True
        return starts & (kinds != _SPACE)


@functools.lru_cache(maxsize=2)
def word_tokenizer(model: WordModel) -> WordTokenizer:
    return WordTokenizer(model)


def text_ids(texts: list[bytes], tokenizer: WordTokenizer) -> list[bytes]:
    """Ids of each text, little-endian and 32 bits each."""
    split = [t.split() for t in texts]
    if len(tokenizer.words) > _KEPT:
        tokenizer.words, tokenizer.older = {}, tokenizer.words
    words, older = tokenizer.words, tokenizer.older
    unmet = set().union(*split).difference(words)
    words.update((w, older[w]) for w in unmet & older.keys())
    new = list(unmet.difference(older))
    words.update(zip(new, tokenizer.ids(new), strict=True))
    return [b"".join(map(words.__getitem__, parts)) for parts in split]
