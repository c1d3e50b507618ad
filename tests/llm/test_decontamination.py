"""Tests for benchmark decontamination by pigeonhole filtering and bit-parallel edit distance."""

import random
import tracemalloc

import pytest

from tallyhouse.llm.decontamination import (
    MatchConfig,
    NgramIndex,
    find_closest_passage,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance(pattern, text, anywhere):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new"], ["new", words[i]]])
    return words


@pytest.mark.parametrize("size", [1, 5, 63, 64, 65, 150])
def test_bit_parallel_distance_matches_dynamic_programming(size):
    rng = random.Random(size)
    for _ in range(20):
        pattern = rng.choices(range(3), k=size)
        text = rng.choices(range(3), k=size + 30)
        edits, first, last = find_closest_passage(pattern, text, size - 1)
        assert edits == edit_distance(pattern, text, anywhere=True)
        assert edits == edit_distance(pattern, text[first : last + 1], anywhere=False)
        assert find_closest_passage(pattern, text, edits - 1) is None


@pytest.mark.parametrize("at_once", [50, 10**6])
def test_ngram_index_finds_all_matches_within_max_edit_distance(monkeypatch, at_once):
    monkeypatch.setattr("tallyhouse.llm.decontamination._AT_ONCE", at_once)
    rng = random.Random(1)
    items = [rng.choices("abcdef", k=size) for size in (8, 9, 12, 16, 23, 40, 70)]
    documents = [
        rng.choices("abcdef", k=n % 20)
        + apply_random_edits(item, n % (len(item) // 2), rng)
        + ["f"] * (n % 3)
        for n in range(30)
        for item in items
    ]
    index = NgramIndex([[" ".join(item) for item in items]], MatchConfig())
    actual = [
        (m.text, m.item, m.edits) for m in index.search([*map(" ".join, documents)])
    ]
    expected = [
        (doc_index, item_index, edits)
        for doc_index, words in enumerate(documents)
        for item_index, item in enumerate(items)
        if (edits := edit_distance(item, words, True))
        <= min(len(item) // 4, len(item) - 8)
    ]
    assert actual == expected and 50 < len(actual) < len(documents)


def test_memory_is_bounded_for_frequent_ngram_shared_by_all_items():
    items = [f"Which of the following {generate_text(n, 16)}" for n in range(2000)]
    text = " ".join(
        f"which of the following {generate_text(n, 30, 'bb')}" for n in range(400)
    )
    index = NgramIndex([items], MatchConfig())
    tracemalloc.start()
    matches = index.search([f"{text} {items[7]}"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(match.item, match.edits) for match in matches] == [(7, 0)]
    assert peak_bytes < 50e6


@pytest.mark.parametrize("block_characters", [150, 10**6])
def test_locates_contamination_and_keeps_clean_edge_case_rows(table, block_characters):
    first_item = generate_text("first", 20, "bb")
    second_item = generate_text("second", 30, "cc")
    long_text = generate_text(1, 70_000)
    reformatted = first_item.upper().replace(" ", " ,\n")
    edited = second_item.replace(" ", " extra ", 3)
    items = [
        (1, first_item),
        (2, second_item),
        (2, second_item),
        (None, "two words"),
        (4, "id"),
        (5, None),
        (6, "?"),
    ]
    rows = [
        (20, f"{long_text} {reformatted}"),
        (21, f"So: {edited} {first_item}"),
        (22, first_item[:60]),
    ]
    documents_df = with_conflicting_columns(
        table(TEXTS_SCHEMA, [*EDGE_CASE_TEXTS, *rows])
    )
    benchmark_df = with_conflicting_columns(table(ITEMS_SCHEMA, items))
    config = MatchConfig(block_characters=block_characters)
    expected = [
        (20, 1, 20, 0, len(long_text) + 1, len(rows[0][1])),
        (21, 1, 20, 0, len(edited) + 5, len(rows[1][1])),
        *[
            (
                21,
                2,
                30,
                3,
                4 + edited.index(second_item.split(" ", 3)[3]),
                len(edited) + 4,
            )
        ]
        * 2,
        *[(5, None, 2, 0, 0, 10)] * 2,
    ]
    assert_same_rows(find_contamination(documents_df, benchmark_df, config), expected)
    decontaminated_df = drop_contaminated(documents_df, benchmark_df, config)
    assert decontaminated_df.dtypes == documents_df.dtypes
    clean_rows = [row for row in EDGE_CASE_TEXTS if row != (5, "Two  words")]
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows + rows[2:])


def test_empty_input_returns_no_matches(table, odd_documents, no_documents):
    assert find_contamination(odd_documents, table(ITEMS_SCHEMA, [])).collect() == []
    assert drop_contaminated(odd_documents, table(ITEMS_SCHEMA, [])).count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        find_contamination(
            no_documents, table(ITEMS_SCHEMA, [(1, generate_text(1))])
        ).collect()
        == []
    )
