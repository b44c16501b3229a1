"""Byte-level BPE encoding and decoding of whole texts, with tree concatenation for long runs.

Byte-level BPE first splits a text into runs (words, numbers, punctuation, blanks), and merges
bytes only inside a run. A run of ordinary length is encoded directly. A very long unsplit run is
cut in pieces that are encoded in parallel; then neighbours are joined pairwise up a tree. Around
each join a window of tokens is encoded again, and grows until its first token agrees with the left
side and its last with the right side. As BPE is fixed by which tokens may stand next to each
other, the joined tokens then equal those of the whole run.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from courtline.llm.words import small_pieces

#: How byte-level vocabularies split texts into runs.
RUNS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of more characters are encoded by pieces of this size.
PIECE_CHARS = 2048

_codecs: dict[int, Codec] = {}


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's text; by default ``byte_bpe_50k.json`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with the vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.runs, self.blank = regex.compile(RUNS), regex.compile(r"\s")
        self.codec = tiktoken.Encoding("runs", pat_str=RUNS, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        words = [len(word) for word in text.split()]
        if max(words, default=0) < PIECE_CHARS and len(text) - sum(words) - len(words) < PIECE_CHARS:  # no long run
            return self.codec.encode(text, allowed_special="all")
        ids, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            ids += self._encode_plain(text[at : found.start()])
            ids += self.codec.encode(found[0], allowed_special="all")
            at = found.end()
        return ids + self._encode_plain(text[at:])

    def _encode_plain(self, text: str) -> list[int]:
        """A text without special tokens; short runs together, long ones by the tree."""
        ids, at, last = [], 0, 0
        for run in self.runs.finditer(text):
            if run.end() - run.start() > PIECE_CHARS:
                # How blanks are split depends on what follows them, so the blank run before a long run is cut off first.
                edge = last if self.blank.match(text, max(run.start() - 1, 0)) else at
                for part in (text[at:edge], text[max(at, edge) : run.start()]):
                    ids += self.codec.encode_ordinary(part)
                ids += self.encode_run(run[0])
                at = run.end()
            last = run.start()
        return ids + self.codec.encode_ordinary(text[at:])

    def encode_run(self, run: str, piece: int = PIECE_CHARS) -> list[int]:
        """One unsplit run: encode its pieces in parallel, then join halves up the tree."""
        with ThreadPoolExecutor() as pool:
            parts = list(pool.map(self.whole.encode_ordinary, [run[i : i + piece] for i in range(0, len(run), piece)]))
            while len(parts) > 1:
                odd = parts[len(parts) // 2 * 2 :]
                parts = [*pool.map(self.join, parts[::2], parts[1::2]), *odd]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two neighbouring pieces as if they had been encoded together."""
        size = 4
        while True:
            first, last = max(len(left) - size, 0), min(size, len(right))
            window = self.codec.decode_bytes(left[first:] + right[:last])
            try:
                again = self.whole.encode_ordinary(window.decode())
            except UnicodeDecodeError:  # the window ends inside a character
                size += 1
                continue
            if (first == 0 or again[0] == left[first]) and (last == len(right) or again[-1] == right[last - 1]):
                return left[:first] + again + right[last:]
            size *= 2

    def decode(self, ids: list[int]) -> str:
        return self.codec.decode(ids)


def codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary, built once per Python process."""
    key = hash(vocabulary)
    if key not in _codecs:
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All rows and columns with the text's token ids; null and empty texts have none.

    Strings of special tokens in a text become those tokens. A column already named like ``ids``
    is replaced.
    """
    kept = docs.drop(ids)
    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for piece in small_pieces(batches, text):
            texts = piece.column(piece.schema.get_field_index(text)).to_pylist()
            encoded = pa.array([own.encode(t or "") for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*piece.columns, encoded], [*piece.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """All rows and columns with the text that the token ids stand for; null ids give the empty text.

    A column already named like ``text`` is replaced.
    """
    kept = encoded.drop(text)
    schema = StructType([*kept.schema.fields, StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                texts = [own.decode(i or []) for i in piece.column(piece.schema.get_field_index(ids)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.string())], [*piece.schema.names, text])

    return kept.mapInArrow(run, schema)
