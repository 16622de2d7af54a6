from __future__ import annotations

import json
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spinbook.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    get_tokenizer_path,
)
from spinbook.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def count_reference_tokens(tokenizer_name: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_merges_leftmost_lowest_rank_pair_in_each_sequence():
    merge_table = MergeTable(
        {"a": 0, "b": 1, "aa": 2, "ab": 3, "aaaa": 4},
        [("a", "a"), ("a", "b"), ("aa", "aa")],
    )
    sequences = ["aaaa", "aaab", "aab", "a", "a", "b", "abab"]
    symbols = np.array(["ab".index(letter) for letter in "".join(sequences)])
    assert merge_table.surviving_symbols(
        symbols, np.array(list(map(len, sequences)))
    ).tolist() == [1, 2, 2, 1, 1, 1, 2]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_counts_match_reference_tokenizer_on_random_fragments(name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\u00a0\u2003\u3000\x85aest'1.<é漢😀\u0301",
        "  ",
        " the",
        "'ll",
        "<|endoftext|>",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    counter = TokenCounter(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert counter.count(pa.array(texts))[1].tolist() == count_reference_tokens(
        name, texts
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_long_words_match_reference_tokenizer_with_bounded_pair_lookups(
    name, monkeypatch
):
    rng = random.Random(3)
    original_ranks = MergeTable._ranks
    lookup_counts = []
    length_by_alphabet = {
        string.ascii_lowercase: 60_000,
        "ab": 999,
        "aaaan": 3000,
        "=-": 2000,
        "漢字かなé": 700,
        "s": 257,
    }
    texts = [
        "".join(rng.choices(alphabet, k=length)) + " and the rest"
        for alphabet, length in length_by_alphabet.items()
    ]
    counter = TokenCounter(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    monkeypatch.setattr(
        MergeTable,
        "_ranks",
        lambda *args: lookup_counts.append(len(args[1])) or original_ranks(*args),
    )
    byte_counts, token_counts = counter.count(pa.array(texts))
    assert (
        token_counts.tolist() == count_reference_tokens(name, texts)
        and sum(lookup_counts) < 3 * byte_counts.sum()
    )


def test_counts_edge_case_and_long_texts_without_truncation_or_shuffle(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000, "de"),
        generate_text(rng, 8000).replace(" ", ""),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, texts), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    rows = sorted(counts_df.select("doc_id", "n_bytes", "n_tokens").collect())
    assert [row.n_tokens for row in rows] == count_reference_tokens(
        COUNTING_TOKENIZER, texts
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, "a b"), (1, "a b"), (None, None)], DOCUMENT_SCHEMA),
        "n_tokens",
        "chunks",
    )
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = count_tokens(docs_df, tokenizer_path).select(
        "doc_id", "n_tokens", "chunks"
    )
    assert collect_row_counts(counts_df) == {(1, 2, "mine"): 2, (None, 0, "mine"): 1}
    assert count_tokens(create_documents_df(spark, []), tokenizer_path).collect() == []


def test_rejects_tokenizer_options_that_would_change_counts():
    config = json.loads(
        Path(get_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="add_prefix_space"):
        TokenCounter(json.dumps(config))
