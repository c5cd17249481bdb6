"""Encoders against the tokenizer libraries, token files, conversation windows and secrets."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyarrow import fs
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from touchcredit.llm import chat_windows, piece_transducer, secret_scan, token_store


def texts_of(docs):
    return [r.text or "" for r in docs.collect()] + ["   a  b   ", "x" * 3000, "<s> <0x41> <|endoftext|>", "don't 3.5 a.b,c"]


def test_pieces_match_the_library(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_transducer.load_model(path)
    transducer = piece_transducer.PieceTransducer(model)
    for text in texts_of(odd_documents):
        ids = transducer.encode(text)
        assert ids.tolist() == library.encode(text)
        assert transducer.decode(ids) == library.decode(ids.tolist())
    rows = piece_transducer.encode_pieces(odd_documents, model).collect()
    assert all(r.n_pieces == len(r.piece_ids) for r in rows)
    assert {r.doc_id for r in rows if not r.decodes} == {10}
    assert piece_transducer.encode_pieces(no_documents, model).count() == 0


def test_unigram_pieces_take_the_lightest_path():
    """A made-up model of a few pieces."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    proto.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for value in range(256):
        proto.pieces.add(piece=f"<0x{value:02X}>", score=0, type=kinds.BYTE)
    for piece, score in {"▁": -3, "a": -4, "b": -4.5, "ab": -5, "ba": -5.5, "▁a": -4.2, "aba": -9, "bab": -7}.items():
        proto.pieces.add(piece=piece, score=score, type=kinds.NORMAL)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    transducer = piece_transducer.PieceTransducer(proto.SerializeToString())
    for text in ("ababab", "a b ab", "babba abab", "abcab"):
        assert transducer.encode(text).tolist() == library.encode(text)


def test_token_files_round_trip(spark, odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read())
    for text in texts_of(odd_documents):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    folder = "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = token_store.write_tokens(odd_documents, folder, path, 1)
    rows = sorted(token_store.read_tokens(spark, files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_documents.collect()), key=lambda i: (i is not None, i or 0))
    begin = 0
    for r in rows:
        assert r.start == begin and 4 * r.n_tokens == len(r.ids)
        begin += r.n_tokens
    wanted = sorted(tuple(library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd_documents.collect())
    assert sorted(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == wanted
    assert token_store.read_tokens(spark, token_store.write_tokens(no_documents, folder, path, 1), folder).count() == 0


def test_damaged_frame_is_noticed():
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    with open(path, "wb") as out:
        writer = token_store.TokenFileWriter(out, 50_000)
        for i in range(3):
            writer.add(i, np.arange(500) * (i + 1))
        writer.finish()
    with fs.LocalFileSystem().open_input_file(path) as source:
        reader = token_store.TokenFileReader(source)
        assert reader.read(2).tolist() == (np.arange(500) * 3).tolist()
        reader.entries = reader.entries.copy()
        reader.entries["checksum"][1] += 1
        with pytest.raises(ValueError, match="damaged"):
            reader.read(1)


CHATS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "\\### Assistant: </turn> ok"),
    (1, 2, "assistant", "### user\n</turn>\n\\"),
    *[(2, n, "assistant" if n % 2 else "user", f"turn {n} " * 20) for n in range(12)],
    (3, 0, None, None),
    (3, 0, None, None),
    (None, 1, "assistant", ""),
    (4, 1, "assistant", "long " * 900),
    (4, 2, "assistant\n", "x"),
]


@pytest.mark.parametrize(("budget", "history"), [(100, 50), (512, 128), (1, 0)])
def test_conversations_read_back(spark, budget, history):
    chats = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_conversations(chats, budget, history)
    got = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for conv in {c[0] for c in CHATS}:
        turns = [(role or "", text or "") for c, _, role, text in CHATS if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    parsed = [chat_windows.parse(r.text) for r in windows.where("conv_id = 2").collect()]
    if budget == 100:
        assert len(parsed) > 1 and all(sum(len(t.text.split()) for t in turns) <= budget for turns in parsed)


def test_patterns_and_odd_texts(spark, odd_documents, no_documents):
    text = 'passwd = "abc123" TOKEN: x1 AKIA' + "A1" * 10 + " secret=" + "0a" * 14
    assert secret_scan.pattern_spans(text) == [(0, 0, 16), (28, 1, 52), (53, 0, 88), (60, 2, 88)]
    assert secret_scan.scan(odd_documents).count() == odd_documents.count()
    assert secret_scan.scan(no_documents).count() == 0


def test_scan_leaves_addresses_alone(spark):
    rows = [f"set password=0a{i:018x}7 here" for i in range(200)]
    rows += [f"write to user{i}.name{i % 7}@mail{i % 9}.example.com today" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert found == {i: [0] if i < 200 else [] for i in range(400)}


def test_held_out_accuracy_of_the_network():
    rng = np.random.default_rng(5)
    hexes = ["".join(rng.choice(list("0123456789abcdef"), 24)) for _ in range(600)]
    mails = [f"user{i}.name@mail{i % 9}.example.com" for i in range(600)]
    texts = [f"token={h} ." for h in hexes] + [f"write to {m} now" for m in mails]
    windows = [secret_scan._shown(t, *next(secret_scan.candidates(t)))[0] for t in texts]
    labels = np.arange(1200) < 600
    order = rng.permutation(1200)
    net = secret_scan.train([windows[i] for i in order[:800]], labels[order[:800]])
    judged = net.probability([windows[i] for i in order[800:]]) >= net.threshold
    assert judged[labels[order[800:]]].mean() > 0.9
    assert judged[~labels[order[800:]]].mean() < 0.02
    unlisted = [f"credential {h} here" for h in hexes]  # a name that no pattern knows
    shown = [secret_scan._shown(t, *next(secret_scan.candidates(t)))[0] for t in unlisted]
    assert (net.probability(shown) >= net.threshold).mean() > 0.8
