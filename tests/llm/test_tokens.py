from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.llm import tokens
from tallyloom.llm.tokens import count_tokens, encode_texts, get_tokenizer_path
from tests.llm.corpora import assert_rows, prose, table

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_edge_case_texts(count):
    rng = Random(0)
    fragments = [
        *"    \n\n\t\r\x00\x1c\x85\xa0\u2003\u3000'.,",
        "'s",
        "the",
        "É",
        "à",
        "\u0301",
    ]
    fragments += ["語", "😀", "12", "ΟΣ", "<|endoftext|>", "<s>"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_and_ids_match_whole_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "TEXT_BATCH_BYTES", 301)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 4000)
    texts = [
        None,
        "",
        " ",
        prose(20_000, 0),
        "語" * 2000,
        " " * 999,
        *make_edge_case_texts(3000),
    ]
    rows = [*enumerate(texts), (6, texts[6]), (None, "no id")]
    path = get_tokenizer_path(name)
    encode = load_reference_encoder(name)
    result_df = encode_texts(count_tokens(table(spark, rows).coalesce(2), path), path)

    def compute_expected(text):
        return (
            len(text.encode()),
            len(encode(text)),
            np.array(encode(text), "<u4").tobytes(),
        )

    expected_rows = [
        (doc_id, *compute_expected(text or ""), "extra") for doc_id, text in rows
    ]
    assert_rows(
        result_df.select("doc_id", "n_bytes", "n_tokens", "ids", "block"), expected_rows
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_long_text_is_encoded_in_evenly_sized_batches(monkeypatch, name):
    monkeypatch.setattr(tokens, "TEXT_BATCH_BYTES", 1000)
    path = Path(get_tokenizer_path(name))
    batches = tokens._CachingEncoder(path.read_bytes(), path.suffix).batches(
        pa.array(["word " * 2000])
    )
    assert [abs(len(parts) - 200) <= 1 for _, parts in batches] == [True] * 10


def test_empty_table_and_all_null_texts(spark):
    assert_rows(count_tokens(table(spark, []), get_tokenizer_path()), [])
    assert_rows(
        encode_texts(table(spark, [(1, None)]), get_tokenizer_path()).select("ids"),
        [(b"",)],
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="expected a .json or .model"):
        count_tokens(table(spark, []), "ranks.tiktoken")
