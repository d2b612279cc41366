"""Encode texts word by word, looking up words that came before.

A tokenizer that never joins characters across the start of a word gives the same ids for a
text as for its words. Words repeat, so each process keeps the ids of those it has encoded,
side by side in one array. A whole batch of texts is looked up and put together with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triagekit.llm.text_hashing import byte_set, read_words, scramble

KEPT_WORDS = 1_500_000  # about 60 MB

_BLANK = byte_set(b" ")


class WordEncoder:
    """Encode texts to arrays of ids.

    ``encode`` returns the ids of texts. It gets new words with the blank before them; the first word of a
    text has none unless ``leading_blank`` puts one before each text. Texts go to ``encode`` whole if they have
    blanks side by side or at an end, contain one of ``special``, or have a word that ``depends`` on what is
    before it. Words are told apart by 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], depends: Callable[[str], bool] = lambda word: False,
                 leading_blank: bool = False, special: tuple[str, ...] = ()):
        self.encode, self.depends, self.special = encode, depends, special
        self.blank = " " if leading_blank else ""
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted
        self.starts = self.lengths = np.zeros(0, np.int64)  # a length of -1 marks a word that depends
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        words = read_words(texts, breaks=b" ")
        counts = np.diff(words.first)
        whole = (words.count_in_texts(_BLANK) != counts - 1) & (np.diff(words.offsets) > 0)
        for name in self.special:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        keys = words.hashes.copy()
        if not self.blank:
            first = words.first[:-1][counts > 0]
            keys[first] = scramble(keys[first] + np.uint64(1))
        distinct, at, word = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > KEPT_WORDS:
            self._forget()
        self._learn(words, distinct, at)
        found = np.searchsorted(self.keys, distinct)[word]
        lengths = self.lengths[found]
        whole[words.text_of[lengths < 0]] = True
        lengths = np.maximum(lengths, 0)
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[found] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[words.first]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        chosen = np.flatnonzero(whole)
        for i, code in zip(chosen, self.encode([self.blank + texts[i].as_py() for i in chosen.tolist()]), strict=True):
            out[i] = code
        return out

    def _learn(self, words, distinct: np.ndarray, at: np.ndarray) -> None:
        """Encode those of some distinct words that are not known yet."""
        place = np.searchsorted(self.keys, distinct)
        new = np.append(self.keys, np.uint64(0))[place] != distinct
        new |= place == len(self.keys)
        if not new.any():
            return
        at = at[new]
        data, stops = words.data.tobytes(), np.append(words.starts, len(words.data))[at + 1]
        names = [data[a:b].rstrip(b" ").decode() for a, b in zip(words.starts[at].tolist(), stops.tolist(), strict=True)]
        if not self.blank:
            starts_text = np.isin(at, words.first)
            before = np.where(starts_text, "", " ").tolist()
        else:
            before = [" "] * len(names)
        codes = self.encode([b + n for b, n in zip(before, names, strict=True)])
        lengths = np.array([-1 if b and self.depends(n) else len(c) for b, n, c in zip(before, names, codes, strict=True)], np.int64)
        sizes = np.array([len(c) for c in codes], np.int64)
        keys = np.append(self.keys, distinct[new])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)[order]
        self.lengths = np.append(self.lengths, lengths)[order]
        self.ids = np.concatenate([self.ids, *codes]).astype(np.uint32)
