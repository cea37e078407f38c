"""Token counts against the tokenizer applied to whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ontime.llm.token_counts import count_tokens, pre_tokens, special_pattern


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _expected(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


# Made-up texts: blanks of every kind, contractions, digits, scripts without spaces and special strings.
TEXTS = [
    None, "", " ", "\n\n  a", "it's 2024's  end \t\n", "a<|endoftext|> b", "  <|endoftext|>  <|endoftext|>x", "<|endoftext",
    "　　全角 空白", "é   x\u0085y", "🙂🙂 ok", "\x1c!\x1c \x00", "a b " * 5000, "x" * 20000,
]


@pytest.mark.parametrize("common", [1, 200_000])
def test_counts_equal_the_tokenizer(spark, vocabulary, common):
    rng = random.Random(5)
    alphabet = " \n\t 　ab'sé1٣!?<|>́🙂中"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, token string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, vocabulary, common=common).collect()}
    assert got == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, _expected(vocabulary, texts)))}


def test_rows_with_one_id_count_together_and_an_empty_table_is_empty(spark, vocabulary):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, vocabulary).collect()}
    twice, three = _expected(vocabulary, ["one two", "three"])
    assert got == {1: (14, 2 * twice), None: (5, three)}
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_every_character_is_cut_as_the_tokenizer_does(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    for code in [*range(0x3100), *range(0xFE00, 0x10000), *range(0x1F300, 0x1F700)]:
        text = f"!{chr(code)}! {chr(code)} !"
        parts = pre_tokens(text)
        assert "".join(parts) == text
        pieces = [t for part in parts for t in tokenizer.encode(part, add_special_tokens=False).ids]
        assert pieces == tokenizer.encode(text, add_special_tokens=False).ids, hex(code)


def test_tokenizers_that_change_texts_are_refused():
    with pytest.raises(ValueError):
        special_pattern(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
