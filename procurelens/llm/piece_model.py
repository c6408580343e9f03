"""Byte-pair encoding into a SentencePiece model's pieces, each traced back to the bytes it came from."""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Callable

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_format

_SPACE = "▁"
_REMEMBERED = 1 << 18  # words whose pieces are kept at hand
_SHORT = 64  # characters of a word that is worth keeping
_NEVER = float("-inf")


class CharacterMap:
    """The compiled character map of a model: a double-array trie of prefixes, then their replacements.

    A unit of the trie holds a label in its lowest byte, the distance to its children from bit 10 on (scaled up if
    bit 9 is set) and, in bit 8, whether a prefix ends there.
    """

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + trie_bytes], dtype="<u4").tolist()
        self.replacements = compiled[4 + trie_bytes :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, str] | None:
        """End and replacement of the longest mapped prefix of ``text`` from ``start`` on."""
        found, place = None, self._children(self.units[0])
        for at in range(start, len(text)):
            place ^= text[at]
            if place >= len(self.units) or self.units[place] & 0x800000FF != text[at]:
                break
            unit = self.units[place]
            place ^= self._children(unit)
            if unit & 256:
                found = at + 1, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start : self.replacements.index(b"\0", start)].decode()

    def starts(self, character: str) -> bool:
        """Whether any mapped prefix may begin with ``character``."""
        place = self._children(self.units[0])
        for byte in character.encode():
            place ^= byte
            if place >= len(self.units) or self.units[place] & 0x800000FF != byte:
                return False
            place ^= self._children(self.units[place])
        return True


class _Known(dict):
    """Encoded words; the short ones are kept, up to a number that bounds the memory."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word)
        if len(word) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = found
        return found


class PieceModel:
    """A byte-pair model with byte fallback; other kinds of models are refused."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        kinds, rules = model_format.ModelProto.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must use byte-pair encoding with byte fallback")
        if model.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("the model must mark white space in front of words")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError("models with user-defined or unused pieces aren't supported")
        self.ids = {p.piece: n for n, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.ratings = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = [0] * 256
        for number, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = number
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.characters = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.leading_space, self.single_spaces = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.words = self._word_pattern()
        self.known = _Known(self._encode_word)

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can reach across, so that merging each word alone gives the same pieces.

        That is so in front of spaces, and between a letter and most marks and digits, if no piece has such neighbours.
        """
        neighbours = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(two == _SPACE != one for one, two in neighbours):
            return re.compile("(?s).+")
        known = {character for piece in self.ids for character in piece} - {_SPACE}
        letters = {character for character in known if character.isalpha()}
        marks = known - letters - {two for one, two in neighbours if one in letters}
        letter, mark = ("".join(map(re.escape, sorted(some))) for some in (letters, marks))
        return re.compile(f"(?s)(?=.){_SPACE}*[^{_SPACE}{letter}]*(?:[{letter}]+[^{_SPACE}{letter}{mark}][^{_SPACE}{letter}]*)*[{letter}]*")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model reads it, and for each of its characters the source byte it comes from, then the end."""
        source = text.encode()
        starts = np.flatnonzero((np.frombuffer(source + b"a", dtype=np.uint8) & 0xC0) != 0x80)
        mapped = [c for c in set(text) if self.characters.starts(c)] if self.characters else []
        if mapped:
            text, starts = self._replace(text, source, starts, re.compile("[" + re.escape("".join(mapped)) + "]"))
        text = text.replace(" ", _SPACE)
        if self.single_spaces:
            spaces = np.array([c == _SPACE for c in text], dtype=bool)
            kept = ~spaces | np.concatenate(([False], ~spaces[:-1]))
            trailing = len(text.rstrip(_SPACE))
            kept[trailing:] = False
            end = starts[trailing]
            text, starts = "".join(c for c, k in zip(text, kept.tolist()) if k), np.append(starts[:-1][kept], end)
        if text and self.leading_space:
            return _SPACE + text, np.concatenate((starts[:1], starts))
        return text, starts

    def _replace(self, text: str, source: bytes, starts: np.ndarray, candidates: re.Pattern) -> tuple[str, np.ndarray]:
        """Replaces the longest mapped prefix at each place that isn't part of an earlier one."""
        done, parts, origins = 0, [], []
        for match in candidates.finditer(text):
            at = match.start()
            found = self.characters.longest_prefix(source, int(starts[at])) if at >= done else None
            if found:
                end, replacement = found
                parts += (text[done:at], replacement)
                origins += (starts[done:at], np.full(len(replacement), starts[at]))
                done = int(np.searchsorted(starts, end))
        return "".join([*parts, text[done:]]), np.concatenate([*origins, starts[done:]])

    def _merge(self, word: str) -> list[str]:
        """Joins neighbours, the best-rated pair first and of equals the leftmost, while the result is a piece."""
        if len(word) > _SHORT:
            return self._merge_long(word)
        parts, rate = list(word), self.ratings.get
        ratings = [rate(a + b, _NEVER) for a, b in zip(word, word[1:])]
        while ratings and (best := max(ratings)) > _NEVER:
            at = ratings.index(best)
            parts[at] += parts.pop(at + 1)
            del ratings[at]
            if at < len(ratings):
                ratings[at] = rate(parts[at] + parts[at + 1], _NEVER)
            if at:
                ratings[at - 1] = rate(parts[at - 1] + parts[at], _NEVER)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The same with the pairs in a heap, for words in which looking for the best one takes long."""
        parts, sizes = list(word), [1] * len(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        waiting: list[tuple[float, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                rating = self.ratings.get(parts[left] + parts[right])
                if rating is not None:
                    heapq.heappush(waiting, (-rating, left, right, sizes[left] + sizes[right]))

        for place in range(len(parts) - 1):
            offer(place, place + 1)
        while waiting:
            _, left, right, size = heapq.heappop(waiting)
            if not parts[left] or not parts[right] or sizes[left] + sizes[right] != size:
                continue
            parts[left], parts[right], sizes[left] = parts[left] + parts[right], "", size
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part]

    def _encode_word(self, word: str) -> bytes:
        """The word's piece ids, each with the number of characters it covers; only the last of an unknown character's bytes covers it."""
        found = []
        for part in self._merge(word):
            if part in self.ids:
                found += (self.ids[part], len(part))
            else:
                for byte in part.encode():
                    found += (self.bytes[byte], 0)
                found[-1] = 1
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the source bytes at which the pieces start, then the end of the last one."""
        normal, origins = self.normalise(text)
        found = np.frombuffer(b"".join(map(self.known.__getitem__, self.words.findall(normal))), dtype="<u4")
        return found[::2], origins[np.concatenate(([0], np.cumsum(found[1::2], dtype=np.int64)))]
