from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from spinbook.llm import grammar_runs
from spinbook.llm.grammar_runs import RunLimits, find_runs, build_re_pair_grammar
from spinbook.llm.periodic_runs import collapse_runs, most_repeated_run
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def find_runs_brute_force(words: list, limits: RunLimits = RunLimits()) -> list[tuple]:
    """Find (start, length, period) runs by comparing the words with a copy shifted by each candidate period."""
    word_ids, min_period_by_span = (
        np.unique(np.array(words, object), return_inverse=True)[1],
        {},
    )
    for period in range(len(words) // limits.min_repeats, 0, -1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(limits.min_words, limits.min_repeats * period)
        min_period_by_span |= dict.fromkeys(
            zip(starts[is_run].tolist(), lengths[is_run].tolist()), period
        )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs_reference(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def generate_nested_repeats(
    rng: random.Random, depth: int, alphabet_size: int
) -> list[int]:
    if not depth:
        return rng.choices(range(alphabet_size), k=rng.randint(1, 4))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1, alphabet_size)
    ]
    return (pattern * 5)[
        : int(len(pattern) * rng.uniform(1, 4.5))
    ] + generate_nested_repeats(rng, 0, alphabet_size)[rng.randint(0, 4) :]


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(1, 3), RunLimits(7, 4)])
def test_runs_match_brute_force(limits):
    rng = random.Random(1)
    fibonacci_words = [[0], [0, 1]]
    for _ in range(12):
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    texts = [
        generate_nested_repeats(rng, rng.randint(0, 3), rng.choice([1, 2, 3, 50]))
        for _ in range(500)
    ]
    texts += [
        *fibonacci_words,
        *(rng.choices([0, 1], [5, 1], k=120) for _ in range(60)),
    ]
    expected = [find_runs_brute_force(words, limits) for words in texts]
    assert [find_runs(words, limits) for words in texts] == expected and sum(
        map(len, expected)
    ) > 150


def test_re_pair_replaces_most_frequent_pair_and_last_rule_expands_to_input():
    rng = random.Random(2)
    for words in (
        [0, 1, *generate_nested_repeats(rng, 3, rng.choice([2, 9]))] for _ in range(40)
    ):
        rules = build_re_pair_grammar(words)
        expansions = {word: [word] for word in words}
        text = "".join(chr(1000 + word) for word in words)
        for symbol, (left, right) in rules.items():
            expansions[symbol] = expansions[left] + expansions[right]
            pair = chr(1000 + left) + chr(1000 + right)
            if (
                max_count := max(
                    text.count(first + second) for first, second in set(pairwise(text))
                )
            ) > 1:
                assert text.count(pair) == max_count
                text = text.replace(pair, chr(1000 + symbol))
        assert expansions[-len(rules)] == words


def test_each_rule_is_searched_once_regardless_of_occurrence_count(monkeypatch):
    original_crossing = grammar_runs._crossing
    calls = []
    monkeypatch.setattr(
        grammar_runs,
        "_crossing",
        lambda *args: calls.append(args) or original_crossing(*args),
    )
    runs = find_runs(([0] * 30 + [1]) * 1024, RunLimits())
    assert Counter(run.period for run in runs) == {1: 1024, 31: 1} and len(calls) <= 15


def test_collapse_matches_reference_with_edge_cases_duplicates_ties_and_conflicting_columns(
    spark,
):
    rng = random.Random(3)
    repetitive_texts = [
        rng.choice([" ", "\n", " \t"]).join(
            map(str, generate_nested_repeats(rng, 3, 30))
        )
        for _ in range(60)
    ]
    texts = [
        f"{generate_text(rng, n)} {first} {generate_text(rng, n % 3)} {last}"
        for n, (first, last) in enumerate(pairwise(repetitive_texts))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 23,
        "x " * 24,
        "x " * 24,
        "x X " * 12,
        "a b c " * 8 + "d e f g " * 8,
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts], DOCUMENT_SCHEMA),
        "runs",
        "collapsed",
        "start",
    )
    collapsed_df = collapse_runs(docs_df).withColumn("best", most_repeated_run("runs"))
    assert "Exchange" not in get_executed_plan(collapsed_df)
    for text, row in zip(texts, collapsed_df.collect(), strict=True):
        words = split_words(text)
        runs = find_runs_brute_force(words)
        assert (row.runs, row.collapsed, row.start) == (
            runs,
            collapse_runs_reference(words, runs),
            "mine",
        )
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(split_words(row.collapsed)),
        )
        assert row.best == max(runs, key=lambda run: run[1] / run[2], default=None)


def test_handles_long_period_at_end_of_long_text_and_empty_input(spark):
    prefix = generate_text(random.Random(4), 200_000)
    pattern = generate_text(random.Random(5), 20_000, "de")
    (row,) = collapse_runs(
        create_documents_df(spark, [f"{prefix} {pattern} {pattern} {pattern}"])
    ).collect()
    assert (row.runs, row.collapsed) == (
        [(200_000, 60_000, 20_000)],
        f"{prefix} {pattern}",
    )
    assert collapse_runs(create_documents_df(spark, [])).collect() == []
