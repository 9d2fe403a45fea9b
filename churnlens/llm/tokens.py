"""Token ids of a byte-level BPE vocabulary, fast on text that repeats its words."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How a byte-level BPE cuts text before merging: contractions, letters, digits, other signs, white space.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space are too much for the fast encoder.
LONG_RUN = 10_000
_LONG_RUN = re.compile(rf"\s{{{LONG_RUN}}}")
# Text whose words are encoded together, about.
BLOCK_BYTES = 16 << 20


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)


class WordTokenizer:
    """Ids of whole texts for the vocabulary in a ``tokenizers`` JSON file, as little-endian 32-bit bytes.

    A word begins at a single space and its ids don't depend on its neighbours,
    so the distinct words of many texts are encoded together, each once, and the
    texts are put together from them. Texts with runs of white space are encoded
    as a whole. Where a text spells out one of the vocabulary's added tokens, it
    has that token's id, as in ``tokenizers``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        signs, special = _byte_signs(), {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in model["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._path, self._slow = path, None
        self._added = special
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def _plain(self, text: str) -> np.ndarray:
        """Ids of a text without added tokens."""
        if len(text) >= LONG_RUN and _LONG_RUN.search(text):
            if self._slow is None:
                self._slow = Tokenizer.from_file(self._path)
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, "<u4")
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        pieces = self._cut.split(text) if self._cut else [text]  # every second piece is an added token
        return b"".join([self._added[p] if i % 2 else self._plain(p).tobytes() for i, p in enumerate(pieces)])

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        texts, ids = texts.fill_null(""), []
        sizes = _lengths(texts)
        blocks = np.cumsum(sizes) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            block = texts.slice(start, end - start)
            ids += map(self.encode, block.to_pylist()) if sizes[start:end].max(initial=0) > BLOCK_BYTES else self._by_words(block)
        return ids

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        split = pc.split_pattern(texts, " ")
        bounds, coded = split.offsets.to_numpy().astype(np.int64), split.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        sizes = _lengths(words)
        opens, closes = ((sizes == 0) | (_lengths(trim(words)) < sizes) for trim in (pc.utf8_ltrim_whitespace, pc.utf8_rtrim_whitespace))

        # White space at the end of a word would merge with the next word's space.
        apart = opens | closes | (sizes >= LONG_RUN)
        joined = self._encoding.encode_to_numpy("".join([f" {w}" for w in words.filter(pa.array(~apart)).to_pylist()]), disallowed_special=())
        ends = np.searchsorted(np.cumsum(self._token_bytes[joined]), np.cumsum(sizes[~apart] + 1)) + 1
        # A text's first word has no space before it.
        firsts = split.flatten().take(pa.array(bounds[:-1])).to_pylist()
        single = [self._plain(text) for text in [*(f" {w}" for w in words.filter(pa.array(apart)).to_pylist()), *firsts]]
        counts = np.concatenate([np.diff(ends, prepend=0), np.array([len(i) for i in single], np.int64)])
        known, begins = np.concatenate([joined, *single]), np.cumsum(counts) - counts
        place = np.empty(len(words), np.int64)
        place[~apart], place[apart] = np.arange(len(ends)), len(ends) + np.arange(apart.sum())

        spelled = place[codes]
        spelled[bounds[:-1]] = len(words) + np.arange(len(texts))
        lengths = counts[spelled]
        after = np.cumsum(lengths)
        ids = known[np.repeat(begins[spelled] - after + lengths, lengths) + np.arange(lengths.sum())].astype("<u4").tobytes()
        cuts = (4 * np.append(0, after)[bounds]).tolist()
        found = [ids[start:end] for start, end in zip(cuts, cuts[1:])]

        runs = np.flatnonzero(closes[codes[:-1]] & opens[codes[1:]])
        whole = set((np.searchsorted(bounds, runs, "right") - 1).tolist())
        for token in self._added:
            whole.update(np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist())
        for i in whole:
            found[i] = self.encode(texts[i].as_py())
        return found
