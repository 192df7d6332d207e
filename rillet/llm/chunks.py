"""Tokenizing by chunks: frequent words are tokenized once per Python worker and looked up afterwards."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

#: Chunks in each of a worker's two memories. When the younger is full it becomes the older one, so frequent chunks stay.
REMEMBERED = 650_000


class ChunkEncoder:
    """Token ids of texts cut into chunks that a tokenizer would never merge across.

    ``encode`` maps a list of chunks to their ids. What has been encoded before changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], remembered: int = REMEMBERED):
        self._encode = encode
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __call__(self, chunks: list[str]) -> bytes:
        """The chunks' ids as 32-bit little-endian numbers."""
        if len(self._known) > self._remembered:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        if absent := set(chunks).difference(known):
            new = [c for c in absent if c not in older]
            known.update((c, older[c]) for c in absent if c in older)
            if new:
                known.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self._encode(new)), strict=True))
        return b"".join(map(known.__getitem__, chunks))
