"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 16_384
OVERLAP = 1_024
CHUNKS_AT_ONCE = 64


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file of ``folder`` (default: the environment's TOKENIZER_DIR), to be sent to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> list[bytes]:
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def vocabulary_size(ranks: bytes) -> int:
    return len(_token_bytes(ranks))


def encode_tokens(ranks: bytes, text: str) -> list[int]:
    return _encoding(ranks).encode_ordinary(text)


def decode_tokens(ranks: bytes, ids: list[int]) -> bytes:
    """The tokens' bytes, one after another."""
    return b"".join(map(_token_bytes(ranks).__getitem__, ids))


def _encode(ranks: bytes, text: str) -> bytes:
    return np.array(encode_tokens(ranks, text), "<u4").tobytes()


def boundaries(text: str, start: int, last: bool) -> list[int]:
    """Ends of the pre-tokens of a chunk that begins at ``start``, as positions in the whole text.

    A boundary depends on the two characters after it, so those that lie
    closer to the end of a chunk are left out unless it is the text's last.
    """
    return [start + m.end() for m in regex.finditer(PATTERN, text) if last or m.end() + 1 < len(text)]


def text_chunks(documents: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row, doc_id, chunk_no, last, part): every text cut into chunks that overlap, each chunk dealt to a task of its own."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in batch.itertuples(index=False):
                for first in range(0, len(text), CHUNKS_AT_ONCE * chunk):
                    starts = range(first, min(len(text), first + CHUNKS_AT_ONCE * chunk), chunk)
                    out = [(row, doc_id, s // chunk, s + chunk + overlap >= len(text), text[s : s + chunk + overlap]) for s in starts]
                    yield pd.DataFrame(out, columns=["row", "doc_id", "chunk_no", "last", "part"]).astype({"doc_id": "Int64"})

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = rows.mapInPandas(cut, "row long, doc_id long, chunk_no long, last boolean, part string")
    # The filter is the one that a join on these columns adds. With it, all uses share one shuffle of the chunks.
    return chunks.where("row is not null and chunk_no is not null").repartition("row", "chunk_no")


def chunk_limits(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row, chunk_no, whole, from, to): which characters of each chunk it has to encode.

    Chunks are split into pre-tokens from wherever they begin, each on its own.
    A split depends only on what follows it, so from the first boundary that a
    chunk shares with its predecessor on both agree, and there the predecessor
    ends and the chunk begins. Only boundaries are brought together for this.
    Where none is shared (one pre-token longer than the overlap), ``whole`` is
    false from that chunk and its predecessor on, and their text must be joined
    before encoding.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            starts = b["chunk_no"] * chunk
            ends = [[s, *boundaries(p, s, last)] for s, p, last in zip(starts, b["part"], b["last"])]
            yield b[["row", "chunk_no"]].assign(
                head=[[e for e in x if e < s + overlap] for s, x in zip(starts, ends)],
                tail=[[e for e in x if e >= s + chunk] for s, x in zip(starts, ends)],
            )

    found = chunks.mapInPandas(split, "row long, chunk_no long, head array<long>, tail array<long>")
    order = Window.partitionBy("row").orderBy("chunk_no")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    begin = F.col("chunk_no") * chunk
    starts = found.select("row", "chunk_no", F.when(F.col("chunk_no") == 0, F.lit(0)).otherwise(shared).alias("start"))
    lost = F.min(F.when(F.col("start").isNull(), F.col("chunk_no"))).over(Window.partitionBy("row"))
    lost = F.coalesce(lost, F.lit(1 << 62))
    return (
        starts.withColumn("next", F.lead("start").over(order)).withColumn("lost", lost)
        .select(
            "row", "chunk_no", (F.col("chunk_no") < F.col("lost") - 1).alias("whole"),
            F.when(F.col("chunk_no") < F.col("lost"), F.col("start") - begin).otherwise(0).alias("from"),
            # Without a usable next start the chunk's own characters are taken, and the last chunk has no others.
            F.when(F.col("chunk_no") < F.col("lost") - 1, F.col("next") - begin).otherwise(
                F.when(F.lead("chunk_no").over(order).isNotNull(), F.lit(chunk))
            ).alias("to"),
        )
    )


def encode_documents(documents: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_tokens, token_ids) for every row; ``token_ids`` are little-endian unsigned 32-bit numbers.

    Null and empty texts have no tokens; control strings are ordinary text.
    Repeated rows and repeated doc_ids give one row each. Texts up to
    ``chunk`` characters are one piece; the chunks of longer ones are dealt over
    tasks, both to be split into pre-tokens and to be encoded.
    """
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([_encode(ranks, t or "") for t in texts], dtype=object)

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ends = [None if pd.isna(x) else int(x) for x in b["to"]]
            texts = [p[int(a) : e] for p, a, e in zip(b["part"], b["from"], ends)]
            ids = [_encode(ranks, t) if whole else None for t, whole in zip(texts, b["whole"])]
            rest = [None if whole else t for t, whole in zip(texts, b["whole"])]
            yield b[["row", "doc_id", "chunk_no"]].assign(ids=ids, rest=rest)

    def join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("chunk_no")
        ids = b"".join(x for x in pieces["ids"] if x is not None)
        ids += _encode(ranks, "".join(x for x in pieces["rest"] if x is not None))
        return pieces[["doc_id"]].head(1).assign(token_ids=[ids])

    short = documents.where(~is_long).select("doc_id", encode("text").alias("token_ids"))
    chunks = text_chunks(documents.where(is_long), chunk, overlap)
    # A hash join of the few limits leaves the chunks where they were dealt to.
    limits = chunk_limits(chunks, chunk, overlap).hint("shuffle_hash")
    pieces = chunks.join(limits, ["row", "chunk_no"]).mapInPandas(
        encode_pieces, "row long, doc_id long, chunk_no long, ids binary, rest string"
    )
    joined = pieces.groupBy("row").applyInPandas(join_pieces, "doc_id long, token_ids binary")
    return short.unionByName(joined).select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def decode_column(token_ids: str, ranks: bytes) -> Column:
    """The bytes of the text behind a column of ``token_ids``; null for null."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        texts = [None if x is None else decode_tokens(ranks, np.frombuffer(x, "<u4").tolist()) for x in ids]
        return pd.Series(texts, dtype=object)

    return decoded(token_ids)
