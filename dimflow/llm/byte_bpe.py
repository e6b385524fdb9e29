"""Byte-level BPE: texts to token ids and back.

A long text is cut into overlapping chunks. Each chunk is split into
pre-tokens on its own; from some place in the overlap on, both neighbours find
the same pre-tokens, and the text is stitched there. The pieces between such
places are then encoded independently, which gives the ids of the whole text.
Decoding concatenates the bytes of the tokens.

A stitch is only made where a letter or digit is followed by a space or line
break: whatever came before, a pre-token ends there, and none reaches back.

Defined cases: a null text counts as empty and has no ids; special tokens are
ordinary text; repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK = 1 << 16  # characters per chunk
OVERLAP = 1 << 10  # characters that a chunk shares with the next one

_PRE_TOKEN = regex.compile(PATTERN)
_LONG_RUN = regex.compile(r"\p{White_Space}{4096,}+")
_SAFE_END = regex.compile(r"[\p{L}\p{N}](?=[ \n])")


def _boundaries(text: str, first: int, last: int) -> set[int]:
    """Ends of the pre-tokens found from ``first`` on that are followed by a space or line break."""
    ends = {m.end() for m in _PRE_TOKEN.finditer(text, first, last)}
    return ends & {m.end() for m in _SAFE_END.finditer(text, first, last)}


def stitched_pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Cut a text where the pre-tokens of neighbouring chunks fall into step again."""
    begin = 0
    for border in range(chunk, len(text), chunk):
        # The left chunk reads on through the overlap, the right one starts afresh at the border.
        left = _boundaries(text, max(begin, border - overlap), min(len(text), border + overlap))
        right = _boundaries(text, border, min(len(text), border + overlap))
        shared = [p for p in left & right if p > border]
        if shared:  # else this border is skipped, and the piece grows
            yield text[begin:min(shared)]
            begin = min(shared)
    yield text[begin:]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _parts(text: str) -> Iterator[tuple[bool, str]]:
    """A text cut at very long runs of white space, and whether a part is a single pre-token.

    The library's split pattern goes back over such a run and gives up at
    about a million signs. A run of white space is one pre-token, but for its last
    sign if something follows: that goes with what follows.
    """
    begin = 0
    for run in _LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield False, text[begin:run.start()]
        yield True, text[run.start():end]
        begin = end
    yield False, text[begin:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    ids = []
    for single, part in _parts(text):
        if single:
            ids.append(np.asarray(encoding._encode_single_piece(part), np.uint32))
        else:
            ids += [np.asarray(encoding.encode_to_numpy(p, disallowed_special=()), np.uint32) for p in stitched_pieces(part)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary, from the given folder or that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its text replaced by ``ids``: the token ids as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    others = [f for f in docs.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            column = batch.column(0)
            rest = batch.select(list(range(1, batch.num_columns)))
            start, encoded, size = 0, [], 0
            for i in range(len(column)):
                encoded.append(encode(encoding, column[i].as_py() or "").astype("<u4").tobytes())
                size += len(encoded[-1])
                if size > 16 << 20 or i == len(column) - 1:  # long texts leave in small batches
                    yield pa.RecordBatch.from_arrays([*rest.slice(start, len(encoded)).columns, pa.array(encoded, pa.binary())],
                                                     [*(f.name for f in others), ids])
                    start, encoded, size = i + 1, [], 0

    schema = StructType([*others, StructField(ids, BinaryType())])
    return docs.select(text, *[F.col(f"`{f.name}`") for f in others]).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with a column ``decoded``: the concatenated bytes of the tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(column: pd.Series) -> pd.Series:
        encoding = _encoding(shared.value)
        return column.map(lambda b: encoding.decode_bytes(np.frombuffer(b, "<u4").tolist()))

    return encoded.withColumn(decoded, F.pandas_udf(decode, "binary")(ids))
