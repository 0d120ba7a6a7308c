"""Byte-pair encoding of many words at once, on numpy arrays.

All words of a batch lie end to end in one array of symbols.  In each round
every word merges its own pair of lowest rank, wherever that pair occurs in it;
words without a mergeable pair leave the batch.  The number of rounds is that
of the word that needs most, and each round is a few array operations.

The vocabulary is read from the tokenizer file of the `tokenizers` library and
the ids are those that the library gives.
"""

from __future__ import annotations

import json
import sys
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

_NO_PAIR = np.iinfo(np.int32).max
_TABLE_SIZE = 1 << 19
#: Few enough pieces for their arrays to stay in the processor's cache.
MERGED_AT_ONCE = 8192


#: The Unicode white space characters.
_WHITE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace() and not 28 <= ord(c) < 32)
#: Python's split() also cuts at these, which are no white space in Unicode.
_CONTROLS = "".join(map(chr, range(28, 32)))
_WORD = regex.compile(f"[^{_WHITE}]+")
_PIECE = regex.compile(r"\p{L}+|\p{N}|\n|'s|'t|'re|'ve|'m|'ll|'d|[^" + _WHITE + r"\p{L}\p{N}]+")
#: Beyond the Latin, Greek and Cyrillic blocks, libraries differ in the Unicode version that they know.
_OTHER_SCRIPT = regex.compile(f"[{chr(0x500)}-{chr(sys.maxunicode)}]")


def split_white(text: str) -> list[str]:
    """The runs of characters other than Unicode white space."""
    if any(c in text for c in _CONTROLS):
        return _WORD.findall(text)
    return text.split()


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Ids of white-space-free words under a BPE vocabulary with word ends.

    ``definition`` is the JSON text of the tokenizer.  Results are remembered,
    for at most ``remembered`` words.
    """

    def __init__(self, definition: bytes | str, remembered: int = 400_000):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self._inner = np.array([vocabulary[c] for c in letters], np.int32)
        self._last = np.array([vocabulary[c + suffix] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # One key more, which no pair has, for the slots that are empty.
        self._keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs] + [2**64 - 1], np.uint64)
        self._table = _hash_table(self._keys[:-1])
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self._letter_bytes = {ord(c): b for b, c in enumerate(letters)}
        self._library = Tokenizer.from_str(definition if isinstance(definition, str) else definition.decode())
        self._special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def encode(self, texts: list[list[str]]) -> dict[str, bytes]:
        """The ids of every word in ``texts`` as little-endian unsigned 32-bit integers."""
        new = set().union(*texts).difference(self._known)
        if len(self._known) + len(new) > self._remembered:
            self._known, new = {}, set().union(*texts)
        if new:
            self._learn(list(new))
        return self._known

    def _learn(self, words: list[str]) -> None:
        special = [w for w in words if "<|" in w and self._at_special and self._at_special.search(w)]
        for word in special:
            parts = self._at_special.split(word)
            self._encode_plain(parts[::2])
            self._known[word] = b"".join(self._special[p].to_bytes(4, "little") if i % 2 else self._known[p] for i, p in enumerate(parts))
        self._encode_plain([w for w in words if w not in special] if special else words)

    def _encode_plain(self, words: list[str]) -> None:
        other = {w for w in words if _OTHER_SCRIPT.search(w)} if _OTHER_SCRIPT.search("".join(words)) else ()
        if other:
            self._encode_other(list(other))
            words = [w for w in words if w not in other]
        if words:
            self._encode_common(words)

    def _encode_other(self, words: list[str]) -> None:
        """Encode words of any script, cut into pieces by the library."""
        cut = [self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(w)) for w in words]
        ids, sizes = self.merge([bytes(map(self._letter_bytes.__getitem__, map(ord, p))) for ps in cut for p, _ in ps])
        data = ids.astype("<u4").tobytes()
        bounds = (4 * np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0] + [len(ps) for ps in cut])]).tolist()
        self._known.update(zip(words, [data[a:b] for a, b in zip(bounds, bounds[1:])]))

    def _encode_common(self, words: list[str]) -> None:
        """Cut the words into pieces, encode each different piece once and join the pieces' ids."""
        text = unicodedata.normalize("NFC", "\n".join(words) + "\n")
        # Each character is lowered by itself: a sigma at a word's end stays an ordinary sigma.
        pieces = _PIECE.findall(text.replace("\u03a3", "\u03c3").lower())
        number = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        at = np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces))
        del number["\n"]
        different = [p.encode() for p in number]
        parts = [self.merge(different[i:i + MERGED_AT_ONCE]) for i in range(0, len(different) + 1, MERGED_AT_ONCE)]
        ids = np.concatenate([p[0] for p in parts])
        end_of_word = int(at[-1])
        sizes = np.insert(np.concatenate([p[1] for p in parts]), end_of_word, 0)
        starts = np.cumsum(sizes) - sizes
        counts = sizes[at]
        stops = np.cumsum(counts)
        flat = ids[np.arange(stops[-1]) + np.repeat(starts[at] - (stops - counts), counts)]
        data, bounds = flat.astype("<u4").tobytes(), (4 * stops[at == end_of_word]).tolist()
        self._known.update(zip(words, [data[a:b] for a, b in zip([0, *bounds], bounds)]))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and how many each piece has."""
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        counts = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), counts)
        ids = self._inner[data]
        last = np.cumsum(counts) - 1
        ids[last] = self._last[data[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.append(self._rank(ids[:-1], ids[1:], owner[:-1] == owner[1:]), _NO_PAIR)
        while True:
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(ids))))
            over = best == _NO_PAIR
            if over.any():
                done.append((owner[over], ids[over]))
                left = ~over
                ids, owner, rank, best = ids[left], owner[left], rank[left], best[left]
                if not len(ids):
                    break
            merge = rank == best
            if (merge[1:] & merge[:-1]).any():  # equal symbols in a row: from the left, none twice
                at = np.arange(len(merge))
                start = np.maximum.accumulate(np.where(merge & np.concatenate(([True], ~merge[:-1])), at, 0))
                merge &= (at - start) % 2 == 0
            ids[merge] = self._merged[rank[merge]]
            keep = np.concatenate(([True], ~merge[:-1]))
            ids, owner, rank, fresh = ids[keep], owner[keep], rank[keep], np.flatnonzero(merge[keep])
            # Only the pairs that a merged symbol stands in are new.
            fresh = np.concatenate((fresh, fresh[fresh > 0] - 1))
            behind = np.minimum(fresh + 1, len(ids) - 1)
            rank[fresh] = self._rank(ids[fresh], ids[behind], (owner[fresh] == owner[behind]) & (fresh < behind))
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([i for _, i in done])[order], np.bincount(owner, minlength=len(pieces))

    def _rank(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, looked up in an open hash table."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = _slots(keys)
        at = self._table[slot]
        rank = np.where((self._keys[at] == keys) & joined, at, _NO_PAIR).astype(np.int32)
        open_ = np.flatnonzero((at >= 0) & (self._keys[at] != keys) & joined)
        while len(open_):
            slot[open_] = (slot[open_] + 1) % _TABLE_SIZE
            at = self._table[slot[open_]]
            hit = (at >= 0) & (self._keys[at] == keys[open_])
            rank[open_[hit]] = at[hit]
            open_ = open_[(at >= 0) & ~hit]
        return rank


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)


def _hash_table(keys: np.ndarray) -> np.ndarray:
    """For each slot the number of the key in it, or -1; a key is in its own slot or the next free one."""
    table, slot, rest = np.full(_TABLE_SIZE, -1, np.int32), _slots(keys), np.arange(len(keys))
    while len(rest):
        free = rest[table[slot[rest]] < 0]
        table[slot[free]] = free
        rest = rest[table[slot[rest]] != rest]
        slot[rest] = (slot[rest] + 1) % _TABLE_SIZE
    return table


_encoders: dict[int, WordEncoder] = {}


def shared_encoder(definition: bytes) -> WordEncoder:
    """One encoder per Python process, which keeps what it has learned from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
