import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.llm.piece_encoding import Decoder, Encoder, WordIds, _encode_block, decode_ids, default_vocabulary, encode_texts

# Texts made up to be hard for the encoder.
ODD_TEXTS = [
    None, "", " ", "a", "  x   y ", "\n\n \t", "▁", "▁▁a▁ b", "日本語のテキスト" * 30, "a" * 3000, "= " * 50 + "=" * 333, "\x00 a\x00",
    "<s> </s> <0x0A> <unk>", "ﬁ é é 😀👩‍👩‍👧 ꙮ", " " * 100 + "x" + " " * 37, "a", "don't stop-believing 3.14159",
]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_documents_match_the_library(documents, vocabulary, library, by_id):
    encoded = encode_texts(documents(list(enumerate(ODD_TEXTS))), vocabulary)
    found = by_id(decode_ids(encoded, vocabulary))
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids)


def test_random_words_match_the_library(vocabulary, library):
    encoder = Encoder(vocabulary)
    pieces = sorted(vocabulary.ids)
    word = st.lists(st.sampled_from(pieces), min_size=1, max_size=10).map("".join) | st.text("aeinst rhl=-", min_size=1, max_size=60) | st.text(min_size=1)

    @settings(max_examples=1500, deadline=None)
    @given(word)
    def check(text):
        assert encoder.encode(" " + text.replace("▁", " ")) == library.encode(text)

    check()


def test_words_are_encoded_the_same_after_forgetting(vocabulary):
    data = np.frombuffer(b" one two one  three two", np.uint8)
    words = WordIds(Encoder(vocabulary))
    first = _encode_block(data, np.array([0, len(data)]), words, 2)
    again = _encode_block(data, np.array([0, len(data)]), words, 2)
    words.forget()
    assert first == again == _encode_block(data, np.array([0, len(data)]), words, 2)


def test_decoding_any_pieces_matches_the_library(vocabulary, library):
    decoder = Decoder(vocabulary)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.integers(3, 700), max_size=12))
    def check(ids):
        assert decoder.decode(np.array(ids, np.int64), np.array([0, len(ids)]))[0].as_py() == library.decode(ids)

    check()


def test_null_ids_and_clashing_columns(spark, vocabulary):
    table = spark.createDataFrame([(1, None, "x"), (2, [None, 300], "y"), (3, [], "z")], "doc_id int, ids array<int>, decoded string")
    found = {r["doc_id"]: r["decoded"] for r in decode_ids(table, vocabulary).collect()}
    assert found == {1: "", 2: vocabulary.texts[300].decode().removeprefix(" "), 3: ""}


def test_no_rows(documents, vocabulary):
    empty = documents([(1, "x")]).where(F.lit(False))
    assert decode_ids(encode_texts(empty, vocabulary), vocabulary).count() == 0
