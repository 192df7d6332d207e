"""Token files with directly addressable codes: any token can be read without decoding a block.

Ids are split into 8-bit chunks. Level 0 holds the lowest chunk of every id,
with a bitmap that tells which ids go on; level 1 holds the next chunk of those
ids alone, and so forth. The place of an id's next chunk is the number of ids
before it that go on, which a rank directory over the bitmap gives at once
(Brisaboa et al., "Directly Addressable Variable-Length Codes", 2009).

A file is, in little-endian numbers: the magic ``RLTDAC01``; the counts of
documents, tokens and levels (64 bits each); per document its id, whether it
has one, and the end of its tokens (64 bits each); then per level its length
(64 bits), its chunks padded to 8 bytes, its bitmap in 64-bit words and one
32-bit rank per word, padded to 8 bytes.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.bits import Bits
from rillet.llm.chunks import ChunkEncoder
from rillet.llm.common import cut, shared_dir
from rillet.llm.files import attempt_name, dealt_out, open_storage

MAGIC = b"RLTDAC01"
#: A task starts a new file once it has so many tokens, which bounds its memory.
FILE_TOKENS = 2_000_000
#: Tokens decoded at a time when a file is read through.
READ_TOKENS = 1_000_000


def _padded(data: np.ndarray) -> bytes:
    raw = data.tobytes()
    return raw + bytes(-len(raw) % 8)


def pack(tokens: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """File content for the documents' ids and token counts, and all of their tokens in a row."""
    levels, left = [], tokens.astype("<u4")
    while True:
        more = left >> 8
        goes_on = more > 0
        bits = Bits.of(goes_on)
        levels.append(np.int64(len(left)).tobytes() + _padded(left.astype(np.uint8)) + bits.words.tobytes() + _padded(bits.ranks))
        left = more[goes_on]
        if not len(left):
            break
    named = np.array([d is not None for d in doc_ids], "<i8")
    ids = np.array([d or 0 for d in doc_ids], "<i8")
    counts = np.array([len(doc_ids), len(tokens), len(levels)], "<i8")
    return b"".join([MAGIC, counts.tobytes(), ids.tobytes(), named.tobytes(), np.cumsum(lengths, dtype="<i8").tobytes(), *levels])


class TokenFile:
    """Random access to the tokens and documents of one file's content."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        at = 8

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes + -found.nbytes % 8
            return found

        n_docs, self.n_tokens, n_levels = map(int, take("<i8", 3))
        ids, named = take("<i8", n_docs), take("<i8", n_docs)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, named, strict=True)]
        self.ends = take("<i8", n_docs)
        self._levels = []
        for _ in range(n_levels):
            n = int(take("<i8", 1)[0])
            words = -(-n // 64)
            self._levels.append((take("u1", n), Bits(take("<u8", words), take("<u4", words))))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The tokens at any places, in any order."""
        found = np.zeros(len(places), "<u4")
        which, where = np.arange(len(places)), np.asarray(places, np.int64)
        for level, (chunks, bits) in enumerate(self._levels):
            if not len(where):
                break
            found[which] |= chunks[where].astype("<u4") << np.uint32(8 * level)
            on = bits.test(where)
            which, where = which[on], bits.rank(where[on])
        return found

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Each document's id, first place in the file and tokens (32-bit little-endian)."""
        start = 0
        for doc_id, end in zip(self.doc_ids, self.ends.tolist(), strict=True):
            steps = [self.at(np.arange(a, min(a + READ_TOKENS, end))).tobytes() for a in range(start, end, READ_TOKENS)]
            yield doc_id, start, b"".join(steps)
            start = end


#: A full stop or comma between a letter and white space: always a token of its own. Not so after İ, whose
#: lower case ends in a combining dot, which the stop joins.
_STOP = re.compile(r"[.,](?<=[^\W\d_İ].)(?=\s|$)")


def split_words(text: str) -> list[str]:
    """Chunks for a tokenizer that lower-cases and drops white space: words in lower case without their stop or comma."""
    if "<|" not in text:  # names of special tokens must keep their case
        text = _STOP.sub(r" \g<0>", text.encode().lower().decode())
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> ChunkEncoder:
    """Encoder of a serialised tokenizer, for the chunks of ``split_words``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(tokenizer).encode_batch_fast
    return ChunkEncoder(lambda chunks: (e.ids for e in encode(chunks, add_special_tokens=False)))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write every document's ids and an end id, in ascending order of doc_id, to new files in ``folder``.

    Returns the list of files in order: ``part, number, path, n_docs, n_tokens, start``, where ``start``
    counts the tokens in all files before. A null text is empty. Documents without an id come first;
    those that share an id are ordered by text.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        storage, base = open_storage(folder)
        ids, tokens, number = [], [], 0

        def flush() -> pa.RecordBatch:
            content = pack(np.frombuffer(b"".join(tokens), "<u4"), ids, [len(t) // 4 for t in tokens])
            name = attempt_name(".tokens")
            with storage.open_output_stream(f"{base}/{name}") as out:
                out.write(content)
            row = {"part": TaskContext.get().partitionId(), "number": number, "path": f"{folder}/{name}",
                   "n_docs": len(ids), "n_tokens": sum(len(t) // 4 for t in tokens)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int64()), ("number", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                tokens.append(tokenize(split_words(text.as_py() or "")) + end)
                held += len(tokens[-1]) // 4
                if held >= FILE_TOKENS:
                    yield flush()
                    ids, tokens, number, held = [], [], number + 1, 0
        if ids:
            yield flush()

    storage, base = open_storage(folder)
    storage.create_dir(base, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = cut(ordered.mapInArrow(written, "part long, number long, path string, n_docs long, n_tokens long"))
    # Running totals in two levels: over the parts, then over the files of each part.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    earlier = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("earlier"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    return files.join(earlier, "part").withColumn("start", F.col("earlier") + within).drop("earlier")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the listed files; ids are 32-bit little-endian numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                storage, name = open_storage(path)
                with storage.open_input_stream(name) as source:
                    file = TokenFile(source.read())
                rows, held = [], 0
                for doc_id, start, ids in file.documents():
                    rows.append({"doc_id": doc_id, "start": first + start, "ids": ids})
                    held += len(ids)
                    if held >= 4 * READ_TOKENS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return dealt_out(files.select("path", "start"), "path").mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, token count and checksum of every document, read from token files written for the corpus.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless another path is given.
    The files stay in the shared checkpoint folder.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    files = cut(write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, 2, folder))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
