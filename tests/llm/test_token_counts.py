"""Token counts against a unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models

from carelens.llm.queries import document_token_counts
from carelens.llm.tables import read_table
from carelens.llm.token_counts import SPACE, TokenCounter, Vocabulary


def tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """A unigram tokenizer that gives an unknown character one token for each byte."""
    known = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    low = min(s for _, s in vocabulary.pieces)
    pieces = [*vocabulary.pieces, *((p, low) for p, _ in known)]
    return Tokenizer(models.Unigram(pieces, len(vocabulary.pieces), True))


def expected(reference: Tokenizer, text: str | None) -> int:
    return len(reference.encode(f" {text}".replace(" ", SPACE)).ids) if text else 0


def test_ties_and_unknown_characters():
    rng = random.Random(2)
    for _ in range(30):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 4) for _ in range(14)}
        pieces |= {SPACE + p: -rng.randint(1, 5) for p in rng.sample(sorted(pieces), 4)} | {SPACE * 2: -2}
        vocabulary = Vocabulary([(p, float(s)) for p, s in pieces.items()])
        reference, counter = tokenizer(vocabulary), TokenCounter(vocabulary)
        for _ in range(60):
            text = "".join(rng.choices("abcd é  ", k=rng.randint(0, 25)))
            assert counter.count(text) == expected(reference, text), (pieces, text)


def test_all_documents(spark, data_root):
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    reference = tokenizer(Vocabulary.from_sentencepiece(model))
    tables = f"{data_root}/sf0.001"
    found = {r.doc_id: r.n_tokens for r in document_token_counts(spark, tables).collect()}
    texts = {r.doc_id: r.text for r in read_table(spark, tables, "documents").collect()}
    assert found == {k: expected(reference, t) for k, t in texts.items()}


def test_odd_vocabularies():
    assert TokenCounter(Vocabulary([])).count("é") == 5
    assert TokenCounter(Vocabulary([("a", -1.0)])).count(None) == 0
    with pytest.raises(ValueError):
        Vocabulary([(f"a{SPACE}", -1.0)])
