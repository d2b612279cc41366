"""Encode and decode texts with a SentencePiece BPE model.

Distinct marked words are sorted, which lays them out as a trie, and visited in that order.
A forward pass gives every prefix of a word the last piece of its encoding; words that begin
alike share the states of their common prefix. In a BPE model the best path is the one whose
neighbouring pieces would all stay apart if they were merged by rank, and exactly one piece
can end each prefix in this way, so a state is a piece rather than a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from triagekit.llm.text_hashing import parts
from triagekit.llm.word_pieces import WordEncoder

MARK = "▁"
ROWS_DECODED = 256  # at once


class PieceModel:
    """The pieces of a model file and the two directions between texts and ids."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        names = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        self.ids = {names[i]: i for i in ids if i not in special and not model.is_byte(i)}
        self.ranks = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.texts = [b"" if i in special else names[i].replace(MARK, " ").encode() for i in ids]
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model has pieces that cross the start of a word")
        self.codes = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.apart = lru_cache(maxsize=1 << 20)(self._apart)
        self.whole = cache(lambda piece: self._merged(piece) == [piece])
        self.words = WordEncoder(self.encode_words, leading_blank=True)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours by rank, leftmost first, until none can be merged."""
        parts, rank = list(text), self.ranks.get
        ranks = [rank(a + b, np.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        while ranks and (best := min(ranks)) < np.inf:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for j in (i - 1, i):  # the new part's neighbours
                if 0 <= j < len(ranks):
                    ranks[j] = rank(parts[j] + parts[j + 1], np.inf)
        return parts

    def _apart(self, left: str, right: str) -> bool:
        return self._merged(left + right) == [left, right]

    def _extend(self, word: str, known: int, last: list[str], reach: list[int]) -> None:
        """Add the states of the prefixes of ``word`` that are longer than ``known``.

        ``last[end]`` is the piece that ends the encoding of ``word[:end]``, and ``reach[end]``
        the first place from which ``word[:end]`` could still be the beginning of a piece.
        """
        ids, beginnings, whole, apart = self.ids, self.beginnings, self.whole, self.apart
        start = reach[known]
        for end in range(known + 1, len(word) + 1):
            while start < end and word[start:end] not in beginnings:
                start += 1
            reach.append(start)
            for at in range(start, end):
                piece = word[at:end]
                if piece in ids and whole(piece) and (at == 0 or last[at] not in ids or apart(last[at], piece)):
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary becomes its bytes
                char = word[end - 1]
                last.append(char)
                self.codes[char] = np.array([self.byte_ids[b] for b in char.encode()], np.int32).tobytes()

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words or texts, each with the blank before it."""
        marked = [w.replace(" ", MARK) for w in words]
        codes: dict[str, bytes] = {}
        before, last, reach = "", [""], [0]
        for word in sorted(set(marked)):
            common = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                common += 1
            del last[common + 1:], reach[common + 1:]
            self._extend(word, common, last, reach)
            before, found, end = word, [], len(word)
            while end:
                found.append(self.codes[last[end]])
                end -= len(last[end])
            codes[word] = b"".join(reversed(found))
        return [np.frombuffer(codes[w], np.uint32) for w in marked]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of whole texts; a blank is put before each text that isn't empty."""
        return self.words(texts)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@lru_cache(maxsize=1)  # one for each Python process
def piece_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def _with_columns(docs: DataFrame, added: dict[str, T.DataType], source: str, convert, cut) -> DataFrame:
    """Add columns that ``convert`` makes of ``source``, in the blocks that ``cut`` makes of a batch."""
    kept = docs.drop(*added)
    schema = T.StructType([*kept.schema.fields, *[T.StructField(c, kind) for c, kind in added.items()]])
    names = kept.columns

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut(batch):
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], *convert(part.column(source))], names=[*names, *added])

    return kept.mapInArrow(change, schema)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids",
                  restored_col: str | None = None) -> DataFrame:
    """Add ``ids_col`` (array of int) with the piece ids of each whole text.

    Characters outside the vocabulary become byte pieces. Null texts get null, empty texts no ids.
    With ``restored_col``, that column tells whether decoding the ids gives back the text, checked in
    the same pass. Input columns with the added names are replaced. ``model_file`` must be readable by
    every executor.
    """
    def convert(texts: pa.Array) -> list[pa.Array]:
        model = piece_model(model_file)
        codes = model.encode(texts)
        offsets = np.append(0, np.cumsum([len(c) for c in codes])).astype(np.int32)
        values = pa.array(np.concatenate([np.zeros(0, np.uint32), *codes]).view(np.int32))
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        ids = pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(missing))
        if restored_col is None:
            return [ids]
        return [ids, pa.array([model.decode(c) == (t.as_py() or "") for c, t in zip(codes, texts, strict=True)], pa.bool_())]

    added = {ids_col: T.ArrayType(T.IntegerType()), **({restored_col: T.BooleanType()} if restored_col else {})}
    return _with_columns(docs, added, text_col, convert, lambda b: parts(b, text_col))


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col`` with the text of each row's piece ids; null ids get null.

    Decoding an encoded text gives exactly that text, except that the mark U+2581 comes back as a blank.
    An input column ``text_col`` is replaced.
    """
    def convert(ids: pa.Array) -> list[pa.Array]:
        model = piece_model(model_file)
        return [pa.array([None if x.values is None else model.decode(x.values.to_numpy()) for x in ids], pa.string())]

    return _with_columns(docs, {text_col: T.StringType()}, ids_col, convert,
                         lambda b: (b.slice(i, ROWS_DECODED) for i in range(0, b.num_rows, ROWS_DECODED)))
