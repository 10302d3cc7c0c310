"""Test removal of recurring and templated lines. All notices, names and addresses are synthetic."""

import re
from collections import defaultdict

from boothlog.llm import queries
from boothlog.llm.line_templates import TemplateTreeConfig, remove_recurring_lines
from boothlog.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, prose

NAMES = "Ada Bo Cy Di Ed Flo Gus Hal".split()


def test_removes_templated_lines_with_varying_fields_and_keeps_prose(documents):
    passage = prose(99, 300)
    unique_lines = []
    texts = []
    for doc_id, name in enumerate(NAMES):
        unique_lines.append([prose(doc_id), f"Posted by {prose(doc_id + 50, 6)}"])
        boilerplate = [
            "All rights reserved",
            f"{doc_id} readers wrote to desk{doc_id}@example.org",
            f"Posted by {name} in the {name.lower()} news section",
            passage[:40] + replace_random_words(passage[40:], 2, doc_id),
        ]
        texts.append("\n".join([boilerplate[0], *unique_lines[-1], *boilerplate[1:]]))
    actual = remove_recurring_lines(
        documents(texts), TemplateTreeConfig(keep_first=False)
    )
    assert collect_sorted_rows(actual) == [
        (doc_id, "\n".join(lines), 4) for doc_id, lines in enumerate(unique_lines)
    ]


def test_keeps_only_first_occurrence_of_line_shared_by_three_distinct_texts(documents):
    texts = [
        "a\nthrice\ntwice\nthrice",
        "thrice\n\ntwice\n \n",
        "thrice",
        *["copy\ncopy"] * 4,
    ]
    assert collect_sorted_rows(remove_recurring_lines(documents(texts))) == [
        (0, "a\nthrice\ntwice", 1),
        (1, "\ntwice\n \n", 1),
        (2, "", 1),
        *((doc_id, "copy\ncopy", 0) for doc_id in range(3, 7)),
    ]


def replace_words_at(text, positions, replacement):
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(text.split())
    )


def test_long_line_similarity_is_fraction_of_matching_tokens(documents):
    passage = prose(1, 202)
    texts = [
        replace_words_at(passage, range(2 + n, 202, 20), name)
        for n, name in enumerate(NAMES)
    ]
    at_threshold = replace_words_at(passage, range(2, 202, 2), "half")
    below_threshold = replace_words_at(passage, {2, *range(3, 202, 2)}, "less")
    actual = remove_recurring_lines(documents([*texts, at_threshold, below_threshold]))
    assert [text for _, text, _ in collect_sorted_rows(actual)] == [
        texts[0],
        *[""] * len(NAMES),
        below_threshold,
    ]


def test_detects_each_template_in_shared_leaf_regardless_of_variable_positions(
    documents,
):
    passages = [f"Please note {prose(seed, 200)}" for seed in range(4)]
    texts = [
        replace_words_at(passage, range(2 + n, 202, 20), name)
        for n, name in enumerate(NAMES[:3])
        for passage in passages
    ]
    unrelated = [f"Please note {prose(seed, 200)}" for seed in range(4, 100)]
    actual = remove_recurring_lines(documents([*texts, *unrelated]))
    assert [text for _, text, _ in collect_sorted_rows(actual)] == [
        *texts[:4],
        *[""] * 8,
        *unrelated,
    ]


def test_deduplicates_line_over_fifty_words_shared_by_two_distinct_texts(documents):
    long_line = prose(1, 51)
    short_line = prose(2, 50)
    duplicate_text = prose(3, 60)
    prefix = prose(4, 50)
    texts = [
        f"a\n{long_line}\n{short_line}",
        f"{short_line}\n{long_line}\n{long_line}",
        duplicate_text,
        duplicate_text,
    ]
    texts += [f"{prefix} 2001", f"{prefix} 2002"]
    assert collect_sorted_rows(remove_recurring_lines(documents(texts))) == [
        (0, texts[0], 0),
        (1, short_line, 2),
        (2, duplicate_text, 0),
        (3, duplicate_text, 0),
        (4, texts[4], 0),
        (5, "", 1),
    ]


def test_deduplicates_two_long_numeric_lines_only_on_exact_match(documents):
    first, second, shared = (
        " ".join(map(str, range(*bounds))) for bounds in [(60,), (1, 61), (70,)]
    )
    actual = remove_recurring_lines(
        documents([f"{first}\n{shared}", f"{second}\n{shared}"])
    )
    assert collect_sorted_rows(actual) == [(0, f"{first}\n{shared}", 0), (1, second, 1)]


def test_handles_edge_case_rows(documents):
    long_text = "\n".join(
        ["shared", *(prose(seed, 30) for seed in range(3_000)), prose(0, 50_000)]
    )
    shared_line_rows = [
        (20, "shared\nb"),
        (20, "shared\nb"),
        (None, "shared\nc"),
        (21, long_text),
    ]
    docs = with_conflicting_columns(
        documents([*enumerate(EDGE_CASE_TEXTS), *shared_line_rows])
    )
    actual = remove_recurring_lines(docs)
    assert actual.columns == [*docs.columns, "n_dropped"]
    assert set(collect_sorted_rows(actual, "lost", "row", "text_id")) == {
        ("extra",) * 3
    }
    assert collect_sorted_rows(actual, "doc_id", "text") == [
        (None, "c"),
        *enumerate(EDGE_CASE_TEXTS),
        *shared_line_rows[:2],
        (21, long_text.removeprefix("shared\n")),
    ]


def test_handles_empty_input(documents):
    assert collect_sorted_rows(remove_recurring_lines(documents([]))) == []


def test_deduplicates_common_lines_in_sample_documents_with_few_false_positives(
    spark, sample_tables, capsys
):
    original_texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    actual = queries.recurring_lines(spark, sample_tables)
    actual.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

    index_before = defaultdict(set)
    index_after = defaultdict(set)
    for doc_id, cleaned_text in collect_sorted_rows(actual, "doc_id", "text"):
        for docs_by_line, text in (
            (index_before, original_texts[doc_id]),
            (index_after, cleaned_text),
        ):
            for line in text.split("\n"):
                docs_by_line[line].add(original_texts[doc_id])
    common_lines = {line for line, docs in index_before.items() if len(docs) >= 3}
    assert len(common_lines) > 20 and all(
        len(index_after[line]) <= 1 for line in common_lines
    )
    assert sum(
        index_after[line] != index_before[line]
        for line in index_before.keys() - common_lines
    ) < 0.01 * len(index_before)
