"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank vocabulary.

A rank vocabulary lists byte strings in the order in which they were merged.
It becomes a sentencepiece BPE model without any training: each byte maps to
one character, each byte string to a piece scored by its negative rank, and
the text is neither normalised nor given a leading space. Sentencepiece then
joins the same pairs in the same order as the vocabulary's own tokenizer. Texts
are cut into pre-tokens first, and a pre-token that is itself in the
vocabulary is one token. Decoding maps every id back to its bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spm

from rillet.llm.chunks import ChunkEncoder

#: Pre-tokens: contractions, words, numbers and other signs with the space before them, and white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte b stands as the character numbered FIRST_CHARACTER + b in the model's pieces.
FIRST_CHARACTER = 0x100
#: Chunks in each of an encoder's two memories; encoding and decoding workers share an executor.
REMEMBERED = 250_000
#: Chunks start with a space, which is left out, unless they start with this mark.
NO_SPACE = "\0"
#: A full stop or comma that ends a word is a pre-token of its own.
_STOP = re.compile(r"(?<=[^\W\d_])[.,](?= |\Z)")
_UNEVEN = re.compile(r"\0| (?=\s|\Z)")
_AS_PIECE = {b: FIRST_CHARACTER + b for b in range(256)}


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 byte string and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def _piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_PIECE)


def serialise_model(vocabulary: bytes) -> bytes:
    """A sentencepiece BPE model whose piece ids are the vocabulary's ranks; the unknown piece comes last."""
    model = spm.ModelProto()
    model.trainer_spec.model_type = spm.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    by_rank = {rank: token for token, rank in _ranks(vocabulary).items()}
    for rank in range(max(by_rank) + 1):
        token = by_rank.get(rank)
        kind = spm.ModelProto.SentencePiece.UNUSED if token is None else spm.ModelProto.SentencePiece.NORMAL
        model.pieces.add(piece=f"<gap {rank}>" if token is None else _piece(token), score=-rank, type=kind)
    model.pieces.add(piece="<unk>", score=0, type=spm.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


def split_words(text: str) -> list[str]:
    """Cut before every space that a visible character follows: no pre-token runs across such a place.

    Words also lose their stop or comma, so that each is met in one form.
    """
    if _UNEVEN.search(text):
        return [NO_SPACE + chunk for chunk in regex.split(r"(?V1)(?= \S)", text)]
    return (NO_SPACE + _STOP.sub(r" \0\g<0>", text)).split(" ")


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> ChunkEncoder:
    """The vocabulary's encoder, kept by each Python worker from task to task."""
    ranks = _ranks(vocabulary)
    pre_tokens = regex.compile(PRE_TOKEN).findall
    model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(vocabulary))

    def split(chunk: str) -> list[str]:
        if chunk.isalpha():
            return [" " + chunk]
        return pre_tokens(chunk[1:] if chunk[:1] == NO_SPACE else " " + chunk)

    def encode(chunks: list[str]) -> Iterator[list[int]]:
        cut = [[t.encode() for t in split(c)] for c in chunks]
        rare = list({t for tokens in cut for t in tokens if t not in ranks})
        merged = dict(zip(rare, model.encode([_piece(t) for t in rare], num_threads=1), strict=True))
        for tokens in cut:
            yield [i for t in tokens for i in ((ranks[t],) if t in ranks else merged[t])]

    return ChunkEncoder(encode, REMEMBERED)


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, ids)`` of every document; a null or empty text has an empty list of ids.

    Repeated rows are encoded alike and all kept, other columns are ignored, and an empty table gives an empty one.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = encoder(vocabulary)
        for batch in batches:
            ids = [tokenize(split_words(t)) if (t := text.as_py()) else b"" for text in batch.column("text")]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """Put the bytes that ``ids`` stand for into a binary column ``decoded`` in place of ``ids``.

    Every row is kept, repeated ones too, with its other columns but one that is already named ``decoded``.
    """
    others = [f for f in tokens.schema.fields if f.name not in ("ids", "decoded")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in _ranks(vocabulary).items()}
        for batch in batches:
            column = batch.column("ids")
            values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = [b"".join(map(by_rank.__getitem__, values[a:b].tolist())) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(texts, pa.binary())], [*(f.name for f in others), "decoded"]
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "decoded binary"])
    return tokens.select(*(F.col(f"`{f.name}`") for f in others), "ids").mapInArrow(decoded, schema)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR unless another path is given.
    """
    vocabulary = read_ranks(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return decode(digests, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
