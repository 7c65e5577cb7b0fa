"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from pagewatch.llm import pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no SentencePiece model")
TEXTS = [
    "", " ", "   ", "a", "Hello world", " two  spaces   and four    .", "tab\tnew\nline\n\n", "café naïve Übergröße ciónes",
    "日本語のテキストと漢字", "emoji 😀👩‍👩‍👧 end", "\x00\x01", "a" * 1000, "ab" * 700 + " x", "lowercase" * 300, "12345678901234567890" * 20,
    "x = {'a': [1, 2, 3]};  // comment", " 　", "thntionble ereaing", "word " * 3000, "=" * 200, "    " * 50 + "x",
]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(PATH)


def test_ids_equal_the_library(model):
    library, encoder = SentencePieceProcessor(model_file=PATH), pieces.Encoder(model)
    rng = random.Random(1)
    frequent = [p.replace(pieces.SPACE, " ") for p in list(model.ids)[:4000]]
    texts = TEXTS + ["".join(rng.choices(frequent, k=rng.randrange(1, 60))) for _ in range(600)]
    texts += ["".join(rng.choices("abcdehinorst ", k=300)).replace(" ", "", 30) for _ in range(100)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text), text[:80]
        assert pieces.decode(model, encoder.encode(text)) == text


def test_long_words_leave_the_window(model):
    encoder = pieces.Encoder(model)
    text = pieces.SPACE + "thisisonelongwordwithoutanyspace" * 40
    stream = encoder.search(text)
    first = [next(stream) for _ in range(5)]
    assert first == SentencePieceProcessor(model_file=PATH).encode(text[1:])[:5]


def test_words_with_a_known_start_are_not_searched_whole(model):
    library, encoder, checks = SentencePieceProcessor(model_file=PATH), pieces.Encoder(model), []
    apart = encoder.apart
    encoder.apart = lambda left, right: checks.append(right) or apart(left, right)
    word = "ontheingerheitüberationéblenessthwhreandouesentstshlyoring"
    for end in range(1, len(word) + 1):
        assert encoder.encode(word[:end]).tolist() == library.encode(word[:end])
    assert len(checks) < 5 * len(word)


def test_characters_without_a_piece(model):
    library, encoder = SentencePieceProcessor(model_file=PATH), pieces.Encoder(model)
    for text in ("𓀀", "a𓀀", "𓀀𓀁ing", "on𓀀the 𓀀", "the𓀀" * 12, "the𓀀" * 40):
        assert encoder.encode(text).tolist() == library.encode(text)


def test_columns(spark, model):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([None, *TEXTS])], "doc_id long, text string")
    df = df.withColumn("ids", pieces.encode_column(df.text, model))
    got = df.withColumn("back", pieces.decode_column(df.ids, model)).collect()
    assert len(got) == len(TEXTS) + 1 and all(r.text == r.back for r in got)
    assert df.limit(0).count() == 0
