"""Byte-pair encoding from a tokenizer file: vocabulary, merge order and the merging itself."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable

NEVER = 1 << 40
#: Words of up to this many parts are merged by scanning an array of ranks, longer ones with a heap.
SHORT = 128
#: Unicode white space.
WHITE = "\t-\r \x85\xa0  -     　"


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in the file: itself if it is visible, else one from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return [chr(b if b in set(visible) else 256 + hidden.index(b)) for b in range(256)]


class Memo(dict):
    """What ``find`` gives for a word, remembered for a bounded number of words.

    The first ``most`` words stay, which are the frequent ones above all; later
    ones are kept in a second table that starts anew whenever it is full.
    """

    def __init__(self, find: Callable[[str], object], most: int, first: dict | None = None) -> None:
        super().__init__(first or {})
        self.find, self.most, self.recent = find, most, {}

    def __missing__(self, word: str) -> object:
        got = self.recent.get(word)
        if got is None:
            got = self.find(word)
            if len(word) > 64:
                return got
            if len(self) < self.most:
                self[word] = got
            else:
                if len(self.recent) >= self.most // 4:
                    self.recent.clear()
                self.recent[word] = got
        return got


class BpeModel:
    """Merges of one tokenizer file. ``tokens`` has the string of each id, added tokens included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.suffix: str = model.get("end_of_word_suffix") or ""
        everything = self.ids | self.special
        self.size = max(everything.values()) + 1
        self.tokens = [""] * self.size
        for token, i in everything.items():
            self.tokens[i] = token
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.ids[left] * self.size + self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        self.of_byte = [self.ids[c] for c in byte_alphabet()]
        self.of_last_byte = [self.ids[c + self.suffix] for c in byte_alphabet()]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        data = word.encode("utf-8", "replace")
        parts = [self.of_byte[b] for b in data[:-1]]
        parts.append(self.of_last_byte[data[-1]])
        return self._scan(parts) if len(parts) <= SHORT else self._heap(parts)

    def _rank(self, left: int, right: int) -> int:
        return self.ranks.get(left * self.size + right, NEVER)

    def _scan(self, parts: list[int]) -> list[int]:
        """Contiguous rank array: ranks[i] belongs to the boundary between parts i and i + 1.

        The lowest rank names the boundary to delete; only the ranks of the two
        boundaries beside it change.
        """
        get, size, merged = self.ranks.get, self.size, self.merged
        ranks = [get(a * size + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != NEVER:
            i = ranks.index(low)
            token = parts[i] = merged[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(parts[i - 1] * size + token, NEVER)
            if i < len(ranks):
                ranks[i] = get(token * size + parts[i + 1], NEVER)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        """The same merges for very long words, in n log n: boundaries queue by rank and position."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i) for i in range(n - 1) if (r := self._rank(parts[i], parts[i + 1])) != NEVER]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] < 0 or j >= n or self._rank(parts[i], parts[j]) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := self._rank(parts[i], parts[after[i]])) != NEVER:
                    heapq.heappush(queue, (r, i))
            if before[i] >= 0 and (r := self._rank(parts[before[i]], parts[i])) != NEVER:
                heapq.heappush(queue, (r, before[i]))
        return [p for p in parts if p >= 0]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
