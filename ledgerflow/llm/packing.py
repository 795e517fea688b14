"""Pack tokenised documents into training windows of near-equal fill.

Texts are cut into whole windows and a tail; tails are cut into pieces and distributed over windows by
Karmarkar-Karp multiway differencing, which keeps merging the partial partitions with the largest
imbalances so that they cancel out.  When a window would exceed its capacity, the number of windows rises.
"""

from __future__ import annotations

import heapq
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.scratch import Scratch

WINDOW = 2048
END_ID = 1
# Tails are cut into pieces of at most this many tokens, so that every window mixes several.
PIECE = 512
# Pieces that one task distributes at once.
GROUP_PIECES = 1000
# Most words whose tokens a task remembers; the memory then starts anew.
MEMORY_WORDS = 600_000

# Texts of these characters only can be tokenised word by word: Latin letters, ASCII digits and signs.
_PLAIN = re.compile("[\\t\\n\\r\\x20-\\x7E\\xA1-\\xB1\\xB4-\\xB8\\xBA\\xBB\\xBF-\\u012F\\u0132-\\u024F]*")
_SPECIAL = ("<|startoftext|>", "<|endoftext|>")
# Parts into which this vocabulary's tokenizer splits lower-case text.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
# Stands for the end of a part; no plain text holds it.
_END = "\0"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files of byte-level tokenizers."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Encoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit numbers; remembers those of each word.

    Tokens of this vocabulary never cross white space, so plain texts are taken word by word, with the
    vocabulary's own merges.  Texts with rare characters or with the text of a special token go to the
    tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters, special = _byte_letters(), set(_SPECIAL)
        ranks = {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            if token not in special:
                stem = token.removesuffix("</w>")
                ranks[bytes(map(letters.__getitem__, stem)) + _END.encode() * (stem != token)] = number
        self.merges = tiktoken.Encoding("words", pat_str="[^\0]*\0", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        parts = _PARTS.findall(word.lower())
        ids = self.merges.encode_ordinary(_END.join(parts) + _END)
        if len(self) >= MEMORY_WORDS:
            self.clear()
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a null text has none."""
        if not text:
            return b""
        if _PLAIN.fullmatch(text) and not any(mark in text for mark in _SPECIAL):
            return b"".join(map(self.__getitem__, text.split()))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def cut_documents(documents: DataFrame, tokenizer: str, window: int, end_id: int, piece: int) -> DataFrame:
    """Pieces of every tokenised text: doc_id, start, length, ids_crc32, doc_tokens.

    Whole windows come first; the rest is cut into near-equal pieces of at most ``piece`` tokens.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(tokenizer), struct.pack("<I", end_id)
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                whole = total // window * window
                parts = -(-(total - whole) // piece)
                cuts = [*range(0, whole, window), *(whole + (total - whole) * i // parts for i in range(parts)), total]
                for a, b in zip(cuts, cuts[1:]):
                    rows.append((key.as_py(), a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b]), total))
            columns = list(zip(*rows)) or [[]] * 5
            arrays = [pa.array(columns[0], type=batch.schema.types[0]), *(pa.array(c, pa.int64()) for c in columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def difference(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Subset number of each size after Karmarkar-Karp differencing into ``ways`` subsets."""
    n = len(sizes)
    after = np.full(n, -1)  # next member of the same subset
    # Each partial partition has per subset a sum (descending, smallest 0), a first and a last member.
    heap: list[tuple[int, int]] = []
    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for i, size in enumerate(sizes):
        sums, ends = np.zeros(ways, dtype=np.int64), np.full(ways, -1)
        sums[0], ends[0] = size, i
        parts[i] = sums[:1], ends[:1], ends[:1].copy()
        heap.append((-int(size), i))
    heapq.heapify(heap)
    number = n

    def full(part):
        short = ways - len(part[0])
        return [np.concatenate([a, np.full(short, fill)]) for a, fill in zip(part, (0, -1, -1))] if short else part

    while len(heap) > 1:
        one, other = parts.pop(heapq.heappop(heap)[1]), parts.pop(heapq.heappop(heap)[1])
        if len(one[0]) + len(other[0]) <= ways:  # no two subsets need to share
            sums, first, last = (np.concatenate(pair) for pair in zip(one, other))
        else:
            (a, first, last), (b, first_b, last_b) = full(one), full(other)
            b, first_b, last_b = b[::-1], first_b[::-1], last_b[::-1]
            both = (last >= 0) & (first_b >= 0)
            after[last[both]] = first_b[both]
            sums, first, last = a + b, np.where(first >= 0, first, first_b), np.where(last_b >= 0, last_b, last)
        order = np.argsort(-sums, kind="stable")
        sums, first, last = sums[order], first[order], last[order]
        if len(sums) == ways:
            sums = sums - sums[-1]
        parts[number] = sums, first, last
        heapq.heappush(heap, (-int(sums[0] - (sums[-1] if len(sums) == ways else 0)), number))
        number += 1
    subset = np.zeros(n, dtype=np.int64)
    if heap:
        for k, member in enumerate(parts[heap[0][1]][1]):
            while member >= 0:
                subset[member] = k
                member = after[member]
    return subset


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Window number of each piece; the count rises until every window holds its pieces."""
    ways = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        subset = difference(lengths, ways)
        excess = int(np.bincount(subset, weights=lengths, minlength=ways).max(initial=0)) - capacity
        if excess <= 0:
            return subset
        ways += max(1, ways * excess // (4 * capacity))


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    piece: int = PIECE,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pieces of all documents with their place in a window.

    Each text is tokenised with the vocabulary file ``tokenizer`` and ends with ``end_id``; a null text
    has only that.  Returns doc_id, start, length, ids_crc32 and doc_tokens of each piece, the
    sequence_id of its window and its offset there.  Offsets leave no gap.  Repeated rows are packed
    each; an empty table gives no rows.
    """
    pieces = Scratch(documents.sparkSession, "packing").save(
        cut_documents(documents, tokenizer, window, end_id, piece)
    )
    groups = max(1, pieces.where(F.col("length") < window).count() // group_pieces)
    place = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        lengths = frame["length"].to_numpy()
        whole = int((lengths == window).sum())
        number = np.concatenate([np.arange(whole), whole + fill_windows(lengths[whole:], window)])
        frame = frame.assign(sequence_id=frame["_group"] * 2**32 + number)
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - frame["length"]
        return frame.drop(columns="_group")

    schema = f"{_ddl(pieces)}, sequence_id bigint, offset bigint"
    return pieces.withColumn("_group", place).groupBy("_group").applyInPandas(fill, schema)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
