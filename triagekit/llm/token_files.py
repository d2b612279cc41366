"""Write token ids as binary files and read them back.

A corpus is a set of files in ascending order of document id. Each file holds:

* the ids of all its documents, one after the other, as little-endian unsigned integers of
  16 bits (32 if the vocabulary needs them);
* the documents' ids as 64-bit integers;
* the documents' ends in the id array, Elias-Fano encoded: the low bits of each end side by
  side, then the high parts in unary code, then the place of every 256th one in that code;
* a footer of eight 64-bit integers: mark, bytes of an id, ids, documents, low bits of an end,
  and the byte lengths of the three parts of the ends.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.llm.text_hashing import parts
from triagekit.llm.word_pieces import WordEncoder
from triagekit.session import checkpoint_dir

MARK = 0x31464549444B5454
READ_IDS = 4 << 20
SAMPLED = 256  # one in so many ends has its place in the unary code stored
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


class EliasFano:
    """A rising sequence of whole numbers in about ``2 + log2(last / count)`` bits each."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // max(count, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(count)
        unary = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        unary[ones] = 1
        return cls(count, low_bits, low, np.packbits(unary, bitorder="little"), ones[::SAMPLED].astype(np.int64))

    def _low(self, start: int, stop: int) -> np.ndarray:
        first = start * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(stop * self.low_bits + 7) // 8], bitorder="little")[first % 8:]
        bits = bits[:(stop - start) * self.low_bits].reshape(stop - start, self.low_bits).astype(np.int64)
        return (bits << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value number ``i``, read from its neighbourhood only."""
        sample = i // SAMPLED
        start = int(self.samples[sample])
        stop = int(self.samples[sample + 1]) if sample + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:]
        place = start + int(np.flatnonzero(bits)[i % SAMPLED])
        return (place - i) << self.low_bits | int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.count)) << self.low_bits | self._low(0, self.count)


@lru_cache(maxsize=1)  # one for each Python process
def _word_encoder(tokenizer_file: str) -> tuple[WordEncoder, int]:
    """An encoder of texts by their words, and the size of the vocabulary.

    A word that starts with white space belongs to a longer run of white space, which the tokenizer
    treats as a whole. It also finds its special tokens anywhere in a text.
    """
    # A task has one core; threads of the tokenizer's own cost more than they save on short words.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(texts: list[str]) -> list[np.ndarray]:
        # A few at once: the library's results take many times the memory of their ids.
        return [np.array(e.ids, np.uint32) for i in range(0, len(texts), 1000)
                for e in tokenizer.encode_batch_fast(texts[i:i + 1000], add_special_tokens=False)]

    special = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    return WordEncoder(encode, lambda word: word[0].isspace(), special=special), tokenizer.get_vocab_size()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """Encode all texts, write the files into ``folder`` and return their list.

    The list has ``path, first_id, documents, ids`` and ``start`` (ids in all files before).
    ``end_id`` ends each document; null texts are empty and consist of it alone. Null document
    ids come first; rows of equal ids are neighbours in no fixed order. An empty table makes no
    file. Each attempt of a task writes a file of its own, and only listed files count.

    The tokenizer must be byte-level BPE that splits texts before blanks. ``folder`` must be a
    path or address that all executors can write to.
    """
    checkpoint_dir(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = _word_encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out = f"tokens-{uuid4().hex}.bin", None
        doc_ids, lengths = [], []
        for batch in batches:
            for part in parts(batch, "_text"):
                out = out or store.open_output_stream(f"{root}/{name}")
                for code in encode(part.column("_text")):
                    ids = np.append(code, np.uint32(end_id)).astype(kind)
                    lengths.append(len(ids))
                    out.write(ids.tobytes())
                doc_ids.append(part.column("_id").fill_null(NO_ID).to_numpy())
        if out:
            doc_ids, ends = np.concatenate(doc_ids), np.cumsum(lengths)
            index = EliasFano.encode(ends)
            tables = [index.low.tobytes(), index.high.tobytes(), index.samples.astype("<i8").tobytes()]
            footer = [MARK, kind.itemsize, ends[-1], len(ends), index.low_bits, *map(len, tables)]
            out.write(b"".join([doc_ids.astype("<i8").tobytes(), *tables, np.array(footer, "<i8").tobytes()]))
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_id": int(doc_ids[0]),
                                               "documents": len(ends), "ids": int(ends[-1])}])

    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    files = (texts.repartitionByRange("_id").sortWithinPartitions("_id")
             .mapInArrow(write, "path string, first_id long, documents long, ids long").checkpoint())
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class TokenFile:
    """One file, read on demand: the ids of a document are found through its neighbours' ends."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        mark, self.width, self.ids, count, low_bits, *lengths = np.frombuffer(self.file.read_at(64, size - 64), "<i8").tolist()
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        begin = self.width * self.ids
        rest = self.file.read_at(size - 64 - begin, begin)
        self.doc_ids = np.frombuffer(rest, "<i8", count)
        cuts = 8 * count + np.append(0, np.cumsum(lengths))
        low, high, samples = (rest[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        self.ends = EliasFano(count, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8),
                              np.frombuffer(samples, "<i8"))

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` of the whole file."""
        return np.frombuffer(self.file.read_at(self.width * (stop - start), self.width * start), f"<u{self.width}")

    def documents(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of neighbouring documents, read ``READ_IDS`` or one document at a time."""
        i = 0
        while i < len(starts):
            stop = max(i + 1, int(np.searchsorted(ends, starts[i] + READ_IDS, side="right")))
            block = self.read(int(starts[i]), int(ends[stop - 1]))
            yield from (block[a:b] for a, b in zip(starts[i:stop] - starts[i], ends[i:stop] - starts[i], strict=True))
            i = stop

    def document(self, i: int) -> np.ndarray:
        return self.read(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id, start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = file.ends.values()
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.documents(starts, ends)]
                ids = pa.array(file.doc_ids, mask=file.doc_ids == NO_ID)
                yield pa.RecordBatch.from_arrays([ids, pa.array(starts + row["start"]), pa.array(ends - starts),
                                                  pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "start").repartition(spread)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
