"""Packing: token ids equal the tokenizer's own, and pieces cover each document once."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.packing import END, binary_pieces, encode_texts, load_encoder, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up text parts, to meet every rule by which texts are cut.
PARTS = ["a", "bc", " ", "  ", "\n", "\t", "\x0b", "\x85", " ", "　", "'s", "'ll", "12", ".", "!?", "é", "中文", "😀",
         "<|endoftext|>", "\r\n", "\x00", " the"]


def test_ids_equal_the_tokenizers_own():
    pick = random.Random(1)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 12))) for _ in range(5000)]
    texts += ["", " " * 2_000_000, "ab" * 50_000]
    ids, sizes = encode_texts(load_encoder(PATH), texts)
    wanted = [e.ids + [END] for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(w) for w in wanted]
    assert all(np.array_equal(a, b) for a, b in zip(np.split(ids, np.cumsum(sizes)[:-1]), wanted))


def test_pieces_are_binary_digits():
    document, start, length = binary_pieces(np.array([1, 21, 16]), 8)
    assert document.tolist() == [0, 1, 1, 1, 1, 2, 2]
    assert start.tolist() == [0, 0, 8, 16, 20, 0, 8]
    assert length.tolist() == [1, 8, 8, 4, 1, 8, 8]


def test_every_token_lies_in_one_sequence(spark):
    words = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, words, "x"), (2, None, "y"), (3, "", None), (None, "no id", "z"), (4, "twice", "z"), (4, "twice", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = pack_documents(docs, PATH, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(len(p.ids) == 4 * p.length and p.length in {1 << k for k in range(7)} for p in pieces)
    encode = load_encoder(PATH)
    for doc_id, text, copies in [(1, words, 1), (2, "", 1), (3, "", 1), (None, "no id", 1), (4, "twice", 2)]:
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == doc_id)
        joined = np.frombuffer(b"".join(ids for _, ids in own[::copies]), "<u4").tolist()
        assert joined == encode(text) + [END] and len(own) % copies == 0


def test_empty_table_and_odd_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, PATH).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, PATH, longest=1000)
