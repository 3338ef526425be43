import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postalmill.llm import bpe, queries
from postalmill.llm.vocabulary import load_vocabulary
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    read_table_rows,
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    """Load the same tokenizer file with postalmill and the reference `tokenizers` library."""
    path = tokenizer_path(request.param)
    return load_vocabulary(path), Tokenizer.from_file(str(path))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(texts, vocabulary, tokenizer):
    actual = [
        pair
        for ids in bpe.encode_texts(
            pa.array([text.encode() for text in texts]), vocabulary
        )
        for pair in zip(ids.to_pylist(), bpe.decode_ids(ids, vocabulary).to_pylist())
    ]
    for text, pair in zip(texts, actual, strict=True):
        assert pair == reference_round_trip(tokenizer, text), text


def test_trie_branches_only_where_words_diverge():
    assert bpe.build_trie(["ab.", "abc.", "x."]) == {
        "a": {"b": {".": "ab.", "c": "abc."}},
        "x": "x.",
    }


def test_competing_merges_match_reference(both, monkeypatch):
    monkeypatch.setattr(bpe, "TRIE_BYTES", 50_000)
    monkeypatch.setattr(bpe, "_OUTPUT_BYTES", 7_000)
    rng = random.Random(0)
    alphabets = ["ab", "aeht", "ehinrst ", "-=.", "!? ", "oO0'sl ", "éèa\n", "😂❤"]
    texts = [
        "".join(rng.choices(a, k=rng.randint(0, 40)))
        for a in alphabets
        for _ in range(900)
    ]
    assert_matches_reference(texts, *both)


def test_unicode_characters_match_reference(both):
    code_points = [
        *range(0x900),
        *range(0x900, 0xD800, 41),
        *range(0xE000, 0x30000, 257),
    ]
    assert_matches_reference(
        [f"A{chr(code)}.{chr(code)} {chr(code)}b" for code in code_points], *both
    )


def test_handles_edge_case_texts_and_column_name_collisions(spark, both):
    vocabulary, tokenizer = both
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": F.lit(1), "_record": F.lit(2)}
    )
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(docs_df.coalesce(2), vocabulary), vocabulary)
    )
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        assert (row.token_ids, row.decoded) == reference_round_trip(tokenizer, text)
    assert {row["_record"] for row in rows} == {2}
    assert bpe.encode(docs_df.limit(0), vocabulary).collect() == []


def test_decode_skips_unknown_ids_and_handles_truncated_utf8(spark, both):
    vocabulary, tokenizer = both
    truncated_ids = tokenizer.encode("漢", add_special_tokens=False).ids[:1]
    input_rows = [(0, None), (1, [None, -1, 10**6, 70]), (2, truncated_ids)]
    tokens_df = make_df(spark, input_rows, "doc_id int, token_ids array<int>").coalesce(
        1
    )
    actual = [
        row.decoded for row in collect_sorted_by_id(bpe.decode(tokens_df, vocabulary))
    ]
    assert actual == ["", tokenizer.decode([70]), tokenizer.decode(truncated_ids)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(tokenizer_path().read_text(encoding="utf-8"))
    for override in ({"dropout": 0.1}, {"merges": config["model"]["merges"][::-1]}):
        (tmp_path / "t.json").write_text(
            json.dumps(config | {"model": config["model"] | override})
        )
        with pytest.raises(ValueError, match="dropout|merge 0"):
            load_vocabulary(tmp_path / "t.json")


def test_token_checksums_match_reference_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_checksums(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        ids, decoded = reference_round_trip(tokenizer, doc["text"])
        checksums = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        assert actual.pop(doc["doc_id"]) == (len(ids), *checksums)
    assert not actual
