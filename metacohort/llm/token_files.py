"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents, then two Elias-Fano sequences: where each document
ends, and the document ids. They take about 2 + log2(range / count) bits a value in place of 64,
and any single value can be read through sampled positions of the set bits.

Layout: ids, boundary bits, document-id bits, then a footer of eight 64-bit numbers.

A null text counts as empty, so its document holds the end id alone. Null ids come first. Rows that
share an id follow each other in the order of their tokens. Other columns are ignored. An empty
table makes no documents.
"""

from __future__ import annotations

import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.llm import files
from metacohort.llm.byte_bpe import BYTE_TO_CHAR
from metacohort.llm.common import pick, text_or_empty
from metacohort.session import cut_lineage

CACHED_WORDS = 400_000
SAMPLE = 512  # set bits between two sampled positions
PIECE = 1 << 16  # bytes unpacked at a time
READ_DOCUMENTS = 64 * SAMPLE  # documents read back at a time
FILE_BYTES = 256 << 20  # text in one file, about


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray):
        self.count, self.width, self.low, self.high = count, width, low, high
        self._samples: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, last = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (last // max(n, 1)).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros(n + (last >> width) + 1, np.uint8)
        high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, width, low, np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, count: int, width: int) -> EliasFano:
        raw, cut = np.frombuffer(data, np.uint8), (count * width + 7) // 8
        return cls(count, width, raw[:cut], raw[cut:])

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index[:, None] * self.width + np.arange(self.width)
        bits = (self.low[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(np.int64)
        return bits @ (1 << np.arange(self.width, dtype=np.int64))

    def _sampled(self) -> np.ndarray:
        """Position of every ``SAMPLE``-th set bit, found in pieces; nothing else is kept."""
        if self._samples is None:
            found, before = [], 0
            for at in range(0, len(self.high), PIECE):
                ones = np.flatnonzero(np.unpackbits(self.high[at : at + PIECE], bitorder="little"))
                found.append(at * 8 + ones[-before % SAMPLE :: SAMPLE])
                before += len(ones)
            self._samples = np.concatenate(found) if found else np.zeros(0, np.int64)
        return self._samples

    def select(self, first: int, last: int | None = None) -> np.ndarray:
        """Values ``first`` to ``last`` (not included; one value without it), read between sampled set bits."""
        last = min(first + 1 if last is None else last, self.count)
        if first >= last:
            return np.zeros(0, np.int64)
        samples, block = self._sampled(), first // SAMPLE
        begin = int(samples[block]) // 8
        end = int(samples[-(-last // SAMPLE)]) // 8 + 1 if -(-last // SAMPLE) < len(samples) else len(self.high)
        ones = begin * 8 + np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little"))
        skip = int(np.searchsorted(ones, samples[block])) + first - block * SAMPLE
        index = np.arange(first, last)
        return (ones[skip : skip + last - first] - index << self.width) + self._low(index)


class Words(dict):
    """Word between spaces -> its ids as bytes, encoded on first use.

    The tokenizer drops white space and lower-cases, so a text's ids are those of its words in order.
    """

    def __init__(self, tokenizer: str, kind: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer), np.dtype(kind).char
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            found = self._merged(word)
        elif not unicodedata.is_normalized("NFC", word):  # the tokenizer's normal form may join letters and marks anew
            found = self._looked_up(word)
        elif word[-1:] in (",", ".") and word[-2:-1].isalpha() and word[-2] != "İ":  # İ lower-cases to a letter and a mark
            found = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and (lower := word.lower()) != word and "Σ" not in word:
            found = self[lower]
        elif word.isalpha() and "Σ" not in word:
            found = self._merged("".join(map(BYTE_TO_CHAR.get, word.encode())))
        else:
            found = self._looked_up(word)
        if len(self) < CACHED_WORDS:  # frequent words come early
            self[word] = found
        return found

    def _merged(self, word: str) -> bytes:
        """Ids of one pre-token in its final form, where only the merges are left to do."""
        return array(self.kind, [token.id for token in self.merge(word)]).tobytes()

    def _looked_up(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may be a special token, whose letter case counts
            return self._looked_up(text)
        if "Σ" not in text and "İ" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def worker_words(run: str, tokenizer: str, kind: str) -> Words:
    """The words this Python worker has met in all its tasks of one run."""
    return Words(tokenizer, kind)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and ``ids``: each document's token ids with ``end_id`` after them, as little-endian integers.

    For tokenizers that drop white space and ignore case.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    kind = id_type(tokenizer.get_vocab_size())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    run, end = uuid.uuid4().hex, np.array([end_id], kind).tobytes()
    source = pick(docs, id=id_col, text=text_col).select("id", text_or_empty().alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = worker_words(run, shared.value, kind)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "ids": [words.encode(text) + end for text in batch["text"]]})

    return source.mapInPandas(encode, f"id {dict(source.dtypes)['id']}, ids binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 2**16 else "<u4"


class _TokenFile:
    """One token file in the making; ids go straight to the file."""

    def __init__(self, folder: str, kind: str):
        self.address, self.size = files.new_file(folder, ".tokens"), np.dtype(kind).itemsize
        self.out, self.sizes, self.ids = files.write(self.address), [], []

    def add(self, rows: pd.DataFrame) -> None:
        for data in rows["ids"]:
            self.out.write(data)
        self.sizes.append(rows["ids"].map(len).to_numpy() // self.size)
        self.ids.append(rows["id"].dropna().astype("int64").to_numpy())

    def close(self) -> int:
        known = np.concatenate(self.ids)
        first = int(known[0]) if len(known) else 0
        ends, names = EliasFano.of(np.cumsum(np.concatenate(self.sizes))), EliasFano.of(known - first)
        blocks, n_ids = (ends.to_bytes(), names.to_bytes()), int(sum(map(np.sum, self.sizes)))
        footer = [n_ids, ends.count, ends.width, len(blocks[0]), names.count, names.width, len(blocks[1]), first]
        self.out.write(b"".join(blocks) + np.array(footer, "<i8").tobytes())
        self.out.close()
        return n_ids


def range_starts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[int]:
    """Ids that cut the documents into ranges of about equal size: one per shuffle partition, more for a large table."""
    size = pick(docs, text=text_col).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // FILE_BYTES)
    cuts = [i / ranges for i in range(1, ranges)]
    found = pick(docs, id=id_col).agg(F.percentile_approx(F.col("id").cast("long"), cuts or [0.5], 20 * ranges)).first()[0]
    return sorted(set(found or []))


def write_token_files(encoded: DataFrame, folder: str, kind: str, starts: list[int]) -> DataFrame:
    """Write documents in ascending id order, one file per range of ids; one row per file comes back."""

    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), -1, np.searchsorted(starts, ids.fillna(0).astype("int64"), "right")))

    placed = encoded.withColumn("file_no", F.pandas_udf(number, "long")("id"))
    ordered = placed.repartition("file_no").sortWithinPartitions("file_no", "id", "ids")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_no, file = None, None
        for batch in batches:
            for no, rows in batch.groupby("file_no"):
                if no != file_no:
                    if file:
                        yield pd.DataFrame({"file_no": [file_no], "file": [file.address], "n_ids": [file.close()]})
                    file_no, file = no, _TokenFile(folder, kind)
                file.add(rows)
        if file:
            yield pd.DataFrame({"file_no": [file_no], "file": [file.address], "n_ids": [file.close()]})

    return cut_lineage(ordered.mapInPandas(write, "file_no long, file string, n_ids long"))


def read_token_files(written: DataFrame, kind: str, id_col: str = "doc_id") -> DataFrame:
    """Each document as the files hold it: ``start`` in the whole corpus, ``n_tokens`` and the ids' checksum."""
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    listed = written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    size = np.dtype(kind).itemsize

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, start in zip(batch["file"], batch["start"]):
                with files.read(address) as file:
                    n_ids, n, width, length, n_names, name_width, name_length, first = np.frombuffer(file.read_at(64, file.size() - 64), "<i8").tolist()
                    bounds = EliasFano.from_bytes(file.read_at(length, n_ids * size), n, width)
                    names = EliasFano.from_bytes(file.read_at(name_length, n_ids * size + length), n_names, name_width)
                    unnamed, end = n - n_names, 0
                    for at in range(0, n, READ_DOCUMENTS):
                        ends = bounds.select(at, at + READ_DOCUMENTS)
                        starts, end = np.concatenate([[end], ends[:-1]]), int(ends[-1])
                        crc = [
                            zlib.crc32(np.frombuffer(file.read_at((b - a) * size, a * size), kind).astype("<u4").tobytes())
                            for a, b in zip(starts.tolist(), ends.tolist())
                        ]
                        known = names.select(max(at - unnamed, 0), max(at + len(ends) - unnamed, 0)) + first
                        yield pd.DataFrame({
                            id_col: pd.array([None] * (len(ends) - len(known)) + known.tolist(), "Int64"),
                            "start": starts + start, "n_tokens": ends - starts, "ids_crc32": crc,
                        })

    # A stated number keeps adaptive execution from giving this short list to one task.
    return listed.repartition(max(1, written.count()), "file").mapInPandas(documents, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def token_file_index(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all documents, write the token files and return their documents, read back."""
    from tokenizers import Tokenizer

    kind = id_type(Tokenizer.from_file(tokenizer_file).get_vocab_size())
    encoded = encode_documents(docs, tokenizer_file, end_id, id_col, text_col)
    folder = files.new_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(encoded, folder, kind, range_starts(docs, id_col, text_col)), kind, id_col)
