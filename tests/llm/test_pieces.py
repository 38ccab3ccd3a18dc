"""The transducer against the SentencePiece library, and round trips."""

import os
import pickle
import random

import pytest
from sentencepiece import SentencePieceProcessor

from hearth.llm.pieces import MODEL_FILE, PieceTransducer, decode_pieces, encode_pieces, load_transducer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def transducer():
    return load_transducer(PATH)


def test_same_ids_as_the_library(transducer):
    library, rng = SentencePieceProcessor(model_file=PATH), random.Random(3)
    letters = "aabcdeeeinorstthhe  \n\t.,é漢😀ｆ-_<0x>"
    texts = ["", " ", "Hello  world\n\tx", "<s> <0x0A> </s>", "aaaaaaaaaaaaa", "    \n   ", "internationalization of the thing",
             *("".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(3000))]
    for text in texts:
        assert transducer.encode(text) == library.encode(text), text
        assert transducer.decode(transducer.encode(text)) == text
    assert pickle.loads(pickle.dumps(transducer)).encode(texts[6]) == library.encode(texts[6])


def test_least_weight_wins_for_unigram_vocabularies():
    byte_ids = {b: 5 + b for b in range(256)}
    pieces = ["▁", "a", "b", "ab", "▁a", *(f"<{b:#04x}>" for b in range(256))]
    scores = [-1.0, -2.0, -2.0, -3.5, -0.5, *[0.0] * 256]
    own = PieceTransducer(pieces, scores, [True] * 5 + [False] * 256, byte_ids, merges=False)
    assert own.encode("ab") == [4, 2]  # 0.5 + 2 beats 1 + 3.5
    assert own.encode("ac") == [4, 5 + ord("c")]


def test_rows(spark, transducer):
    rows = spark.createDataFrame([(1, "the cat", 5), (2, None, 5), (3, "", 5), (None, "a▁b", 5), (1, "the cat", 5), (4, "lang " * 30000, 5)],
                                 "doc_id long, text string, pieces int")
    found = encode_pieces(rows, transducer)
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == 6 and by_id[2].pieces == by_id[3].pieces == [] and by_id[2].exact
    assert not by_id[None].exact and by_id[1].exact and by_id[4].exact
    assert {(r.doc_id, r.text) for r in decode_pieces(found, transducer).where("exact").collect()} == {
        (1, "the cat"), (2, ""), (3, ""), (4, "lang " * 30000)}
    assert encode_pieces(rows.limit(0), transducer).count() == 0
