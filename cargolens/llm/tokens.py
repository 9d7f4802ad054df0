"""Byte-level BPE tokens of whole texts, and texts from tokens, with the tiktoken library.

Token ids travel as packed little-endian unsigned 32-bit integers, the form
in which training shards store them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.arrow import slices

#: How the rank files of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that the split pattern counts as white space.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE_CHARS = 1 << 16
_WORD_END = re.compile(f"(?<=[^{_WHITE}])[{_WHITE}]")
_LONG_GAP = re.compile(f"[{_WHITE}]{{4096,}}")


@lru_cache(maxsize=4)
def _encoding(ranks: str, pattern: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def _pieces(text: str, start: int, end: int) -> Iterator[str]:
    """Cut text[start:end] where a word ends: no match of the split pattern crosses such a place."""
    while end - start > _PIECE_CHARS and (cut := _WORD_END.search(text, start + _PIECE_CHARS, end)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:end]


def encode_text(text: str, ranks: str) -> np.ndarray:
    """Token ids of one text, equal to tiktoken's for the whole text at once, however long it is.

    A gap of thousands of white characters is one match of the pattern, less
    its last character where a word follows. The library's pattern matcher
    overflows on such gaps, so they are encoded as one unsplit match.
    """
    words, unsplit = _encoding(ranks, SPLIT), _encoding(ranks, r"[\s\S]+")
    if len(text) <= _PIECE_CHARS:
        return np.array(words.encode_ordinary(text), "<u4")
    ids, start = [], 0
    for gap in _LONG_GAP.finditer(text):
        stop = gap.end() - (gap.end() < len(text))
        ids += [np.array(words.encode_ordinary(x), "<u4") for x in _pieces(text, start, gap.start())]
        ids.append(np.array(unsplit.encode_ordinary(text[gap.start():stop]), "<u4"))
        start = stop
    ids += [np.array(words.encode_ordinary(x), "<u4") for x in _pieces(text, start, len(text))]
    return np.concatenate(ids)


def decode_ids(packed: bytes | None, ranks: str) -> bytes:
    """The raw bytes that packed token ids stand for; not checked as UTF-8, so a cut sequence decodes too."""
    return _encoding(ranks, SPLIT).decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())


def _with_binary(df: DataFrame, source: str, targets: tuple[str, ...], convert) -> DataFrame:
    """Add binary columns ``targets``, made together from each value of ``source``; other columns stay as they are."""
    schema = T.StructType([f for f in df.schema.fields if f.name not in targets]
                          + [T.StructField(t, T.BinaryType()) for t in targets])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, source):
            made = [convert(x) for x in part.column(source).to_pylist()]
            kept = [n for n in part.schema.names if n not in targets]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in kept), *(pa.array([x[i] for x in made], pa.binary()) for i in range(len(targets)))],
                [*kept, *targets])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, ranks: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the packed token ids of every whole text; a null text counts as empty.

    ``ranks`` is the path of a tiktoken rank file that every executor can
    open. No special tokens are made. With ``decoded``, a column of that name
    gets the bytes that the ids decode to, in the same pass. Columns with the
    names of new ones are replaced; all others, and repeated rows, are kept.
    """
    def convert(x: str | None) -> tuple[bytes, ...]:
        packed = encode_text(x or "", ranks).tobytes()
        return (packed, decode_ids(packed, ranks)) if decoded else (packed,)

    return _with_binary(df, text, (ids, decoded) if decoded else (ids,), convert)


def decode(df: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the raw bytes that packed token ids stand for; null ids count as none."""
    return _with_binary(df, ids, (decoded,), lambda x: (decode_ids(x, ranks),))


def n_tokens(ids: str = "ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its packed ids and of the text decoded from them."""
    coded = encode(documents.select("doc_id", "text"), ranks, decoded="decoded")
    return coded.select("doc_id", n_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
