import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from rillet.llm import token_files


def test_any_token_can_be_read_alone():
    rng = np.random.default_rng(5)
    tokens = np.concatenate([rng.integers(0, 300, 500), rng.integers(0, 2**32, 77), [0, 255, 256, 65535, 65536]]).astype("<u4")
    file = token_files.TokenFile(token_files.pack(tokens, [3, None, 9], [500, 0, 82]))
    places = rng.permutation(len(tokens))
    assert (file.at(places) == tokens[places]).all()
    assert [int(file.at(np.array([i]))[0]) for i in (0, 63, 64, 581)] == [int(tokens[i]) for i in (0, 63, 64, 581)]
    assert [(d, s, len(t) // 4) for d, s, t in file.documents()] == [(3, 0, 500), (None, 500, 0), (9, 500, 82)]
    empty = token_files.TokenFile(token_files.pack(np.zeros(0, "<u4"), [], []))
    assert list(empty.documents()) == [] and len(empty.at(np.zeros(0, int))) == 0


def test_corpus_is_written_in_order_and_read_back(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 20_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_files.document_token_files(spark, odd_dir).collect()), key=lambda r: r[1])
    assert got == expected


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        files = token_files.write_token_files(docs, file.read(), 2, str(tmp_path / "tokens"))
    assert token_files.read_token_files(files).count() == 0


def test_odd_texts_encode_like_the_whole_text_at_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encode = token_files.encoder(file.read())
    for text in ("", "Ends. Here, a.b 3.14, e.g.. x.)", "İSTANBUL ΣΑΣ. É, ß.", "it's. We'LL", "<|endoftext|> A <|ENDOFTEXT|>", "a\u0301. \u00a0B,\u2003c", "..., ., 漢字."):
        ids = np.frombuffer(encode(token_files.split_words(text)), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_random_texts_encode_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encode = token_files.encoder(file.read())
    pieces = [*"İIıi.,.,  \n\tAéÉßΣς'’2²٣漢\u0301\u0307\u00a0_-", "BELEDİYESİ", "<|endoftext|>", "<|", "'LL", "Ǆ", "ﬁ"]
    draw = random.Random(11)
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert np.frombuffer(encode(token_files.split_words(text)), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
