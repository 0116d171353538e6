"""Byte-pair token states of word prefixes, for tokenizer files of byte-level BPE.

The encoding of a word's prefix ends in exactly one token: the one whose boundary to the
encoding of what precedes it no merge would ever have crossed. So the last token of every
prefix follows from the last tokens of shorter prefixes, without replaying merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import regex

# White space as the tokenizer's pattern sees it: a text may be cut before any run of it.
_SPACE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# The split pattern of byte-level BPE files.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in tokenizer files: itself if printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs:
    """Vocabulary and merge order of a tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        names = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: bytes(letters[c] for c in name) for name, i in names.items() if name not in self.special}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.rank: dict[tuple[int, int], int] = {}
        # The pieces at a token's left and right end over time, each with the merge that ends it.
        self.left = {i: [(i, _NEVER)] for i in names.values()}
        self.right = {i: [(i, _NEVER)] for i in names.values()}
        made, reachable = set(), {i for i, b in self.bytes_of.items() if len(b) == 1}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, new = names[a], names[b], names[a + b]
            if new not in made:
                made.add(new)
                self.left[new] += [(p, min(end, rank)) for p, end in self.left[a]]
                self.right[new] += [(p, min(end, rank)) for p, end in self.right[b]]
                if a in reachable and b in reachable and not self._crossed(a, b):
                    reachable.add(new)
            self.rank.setdefault((a, b), rank)
        self.ids = {self.bytes_of[i]: i for i in reachable}
        # Every ending of a token, with its id if it is a token itself, else -1.
        self.endings = {token[k:]: -1 for token in self.ids for k in range(1, len(token))} | self.ids
        self.known: dict[int, bool] = {}

    def _crossed(self, a: int, b: int) -> bool:
        rank = self.rank
        for p, p_ends in self.right[a]:
            for q, q_ends in self.left[b]:
                at = rank.get((p, q))
                if at is not None and at < p_ends and at <= q_ends:
                    return True
        return False

    def follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` can come right after ``a`` in an encoding of one word."""
        key = a << 32 | b
        found = self.known.get(key)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[key] = not self._crossed(a, b)
        return found

    def extend(self, word: bytes, last: list[int]) -> None:
        """Add the last token of each prefix of ``word`` longer than those ``last`` holds (``last[0]`` is unused)."""
        endings, known = self.endings.get, self.known.get
        for end in range(len(last), len(word) + 1):
            fits, start = [], end - 1
            while start >= 0 and (token := endings(word[start:end])) is not None:
                if token >= 0:
                    fits.append((start, token))
                start -= 1
            for start, token in reversed(fits):
                if not start or known(last[start] << 32 | token) or self.follows(last[start], token):
                    last.append(token)
                    break

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, bytes, list[int], int]]:
        """Each distinct word with its bytes, the last token of each prefix, and the length it shares with the word before.

        Sorted order is the depth-first order of the words' prefix tree, so a shared beginning is worked out once.
        """
        last, before = [0], b""
        for data, word in sorted({(w.encode(), w) for w in words}):
            same = 0
            for a, b in zip(data, before):
                if a != b:
                    break
                same += 1
            del last[same + 1 :]
            self.extend(data, last)
            before = data
            yield word, data, last, same

    def parts(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """The units of ``text`` up to each special token, and that token's id (None at the end).

        A unit is a run of white space with what follows it; encodings of units never depend on each other.
        """
        at = 0
        for found in self._special.finditer(text):
            yield _UNIT.findall(text[at : found.start()]), self.special[found.group()]
            at = found.end()
        yield _UNIT.findall(text[at:] if at else text), None


def is_space(letter: str) -> bool:
    return _UNIT.fullmatch(letter + "x") is not None and _UNIT.fullmatch("x" + letter) is None


def words_of(unit: str) -> list[str]:
    """The words of a unit, which are encoded one by one."""
    body = unit[1:] if unit[0] == " " else unit
    if body.isalpha():
        return [unit]
    if body and body[-1] in ".,;:!?" and body[:-1].isalpha():
        return [unit[:-1], unit[-1]]
    return _WORD.findall(unit)
