import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quaydesk.llm.token_counts import (
    build_hash_table,
    count_tokens,
    find_frequent_pretokens,
    probe_hash_table,
)
from quaydesk.llm.tokenizing import Encoder, broadcast_tokenizer, resolve_tokenizer_path
from tests.llm.corpora import to_multiset, create_df, make_document_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　́.,!?:;'aZs1éÉß×÷ЖΣİ漢😀<|",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


@pytest.mark.parametrize("table_entries", [50, 2**17])
def test_counts_match_reference_tokenizer_for_any_lookup_table_size(
    docs, rows, table_entries
):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [(row[0], row[1] or "") for row in rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    counts_df = count_tokens(docs, path, table_entries)
    assert to_multiset(counts_df) == to_multiset(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_sentencepiece_counts_match_full_text_encoding(docs, rows):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    expected = [(row[0], len(model.encode(row[1] or ""))) for row in rows]
    assert to_multiset(count_tokens(docs, path).drop("n_bytes")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pretokenization_preserves_token_ids(spark, name):
    tokenizer_broadcast = broadcast_tokenizer(spark, resolve_tokenizer_path(name))
    assert tokenizer_broadcast.value["can_cut"]
    encoder = Encoder(**tokenizer_broadcast.value)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None, max_examples=400)
    @example([f"{chr(code)}b\n{chr(code)} a{chr(code)}." for code in range(0x500)])
    @given(st.lists(tricky_texts, min_size=1, max_size=4))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_pretoken_splitting_is_disabled_when_tokenizer_adds_prefix_space(
    spark, tmp_path
):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    assert not broadcast_tokenizer(spark, str(tmp_path / "prefixing.json")).value[
        "can_cut"
    ]


def test_finds_most_frequent_pretokens_across_partitions(spark):
    docs = create_df(
        spark,
        make_document_rows([f"rare{n} often often sometimes often" for n in range(9)]),
    )
    tokenizer_broadcast = broadcast_tokenizer(
        spark, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    top_pretokens = find_frequent_pretokens(
        docs.selectExpr("binary(text) AS bytes"), tokenizer_broadcast, entries=2
    )
    assert top_pretokens.to_pydict() == {
        "pretoken": [b" often", b" sometimes"],
        "tokens": [1, 1],
    }


@given(
    st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(0, 300)),
    st.lists(st.binary(min_size=1)),
)
def test_hash_table_returns_values_only_for_inserted_keys(entries, extra_keys):
    table = build_hash_table(
        pa.array(entries, pa.binary()), np.array(list(entries.values()), int)
    )
    keys = [*entries, *extra_keys, *(key + b"\x00" for key in entries)]
    assert probe_hash_table(pa.array(keys, pa.binary()), *table).tolist() == [
        entries.get(key, -1) for key in keys
    ]
