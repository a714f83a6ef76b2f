"""Token counts of a word-level byte-pair tokenizer, by a machine compiled from its file.

The tokenizer first cuts a text into pieces (letter runs, single digits, runs
of other signs, short endings such as 's) and then merges bytes within each
piece, so a text's count is the sum over its pieces. The machine does the
same in two layers:

* character classes drive the transitions that open and close pieces;
* closing a piece emits its number of tokens. That number is compiled once per
  distinct piece and kept in a table, so a word costs one look-up from then on.

White space puts the machine in its start state whatever came before. Texts are
therefore cut at white space into chunks whose state maps are constant: their
counts add up in any order, and a text of any length needs little memory.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantstar.llm.hashing import constants, mix64

#: Characters counted at once.
CHUNK = 1 << 19
#: Pieces a worker remembers; beyond that it starts its table anew.
TABLE_PIECES = 1_500_000

_OTHER, _SPACE, _LETTER, _DIGIT = 0, 1, 2, 3
_POWER = constants(4096, 41)
#: Endings that are pieces of their own.
_ONE, _TWO = "stmd", ("re", "ve", "ll")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        table[code] = _LETTER if major == "L" else _DIGIT if major == "N" else _OTHER
    table[[9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
           0x3000]] = _SPACE
    return table


class PieceCounter:
    """Counts tokens of texts; one per worker process and tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.table: dict[int, int] = {}

    def _emitted(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the pieces in lower-cased code points, and the tokens each emits."""
        kind = _classes()[codes]
        before = np.empty_like(kind)
        before[0], before[1:] = _SPACE, kind[:-1]
        start = (kind != _SPACE) & ((kind != before) | (kind == _DIGIT))
        quote = np.flatnonzero(start & (codes == ord("'")))
        if len(quote):
            padded = np.append(codes, [32, 32, 32])
            one = np.isin(padded[quote + 1], [ord(c) for c in _ONE])
            two = np.zeros(len(quote), bool)
            for a, b in _TWO:
                two |= (padded[quote + 1] == ord(a)) & (padded[quote + 2] == ord(b))
            start[quote[one | two] + 1] = False
            after = np.concatenate([quote[one] + 2, quote[two] + 3])
            after = after[after < len(codes)]
            start[after[kind[after] == _LETTER]] = True
        starts = np.flatnonzero(start)
        if not len(starts):
            return starts, starts
        begin = np.zeros(len(codes), np.int64)
        begin[starts[0]:] = np.repeat(starts, np.diff(np.append(starts, len(codes))))
        place = np.arange(len(codes)) - begin
        value = mix64(codes.astype(np.uint64) + np.uint64(1)) * (kind != _SPACE)
        sums = np.add.reduceat(value * (_POWER[place & 4095] + (place >> 12).astype(np.uint64) * np.uint64(2)), starts)
        keys, first, back = np.unique(sums, return_index=True, return_inverse=True)
        return starts, self._compile(keys, starts[first], codes, kind, start)[back]

    def _compile(self, keys: np.ndarray, at: np.ndarray, codes: np.ndarray, kind: np.ndarray,
                 start: np.ndarray) -> np.ndarray:
        """Tokens of each distinct piece: from the table, or worked out now and kept."""
        if len(self.table) > TABLE_PIECES:
            self.table.clear()
        names = keys.tolist()
        counts = [self.table.get(k, -1) for k in names]
        new = [i for i, c in enumerate(counts) if c < 0]
        if new:
            ends = np.append(np.flatnonzero(start | (kind == _SPACE)), len(codes))
            stops = ends[np.searchsorted(ends, at[new], side="right")]
            pieces = [codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(at[new], stops, strict=True)]
            for i, found in zip(new, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
                counts[i] = self.table[names[i]] = len(found)
        return np.array(counts, np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; texts are handled together in runs of about CHUNK characters."""
        totals = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        owners: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            if self.special and "<" in text:
                totals[i] += len(self.special.findall(text))
                text = self.special.sub("\n", text)
            for part in _cut(text):
                parts.append(part)
                owners.append(i)
                size += len(part)
                if size >= CHUNK:
                    self._add(parts, owners, totals)
                    parts, owners, size = [], [], 0
        self._add(parts, owners, totals)
        return totals

    def _add(self, parts: list[str], owners: list[int], totals: np.ndarray) -> None:
        ready = [unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() for p in parts]
        codes = np.frombuffer("\n".join(ready).encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(codes):
            starts, emitted = self._emitted(codes)
            ends = np.cumsum([len(r) + 1 for r in ready])
            np.add.at(totals, np.array(owners)[np.searchsorted(ends, starts, side="right")], emitted)


def _cut(text: str) -> Iterator[str]:
    """Chunks of a text that end at white space."""
    at = 0
    while len(text) - at > CHUNK:
        space = re.compile(r"[ \n\t]").search(text, at + CHUNK)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``; null and empty texts have 0 of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counter.count(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long"))
