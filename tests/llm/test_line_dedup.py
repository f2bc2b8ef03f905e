from collections import Counter
from random import Random

import pytest

from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.queries import deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def within_edits(left, right, edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return left == right or (
        edits > 0 and any(within_edits(*pair, edits - 1) for pair in suffix_pairs)
    )


def brute_force_dedup(rows, max_edits, min_length):
    seen, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines, dropped_line_nos = [], []
        for line_no, line in enumerate(text.split("\n")):
            edit_limits = (
                max_edits * (min(len(line), len(other)) >= min_length) for other in seen
            )
            if line.strip() and any(
                map(within_edits, [line] * len(seen), seen, edit_limits)
            ):
                dropped_line_nos.append(line_no)
            else:
                retained_lines.append(line)
            seen.append(line)
        result.append((doc_id, "\n".join(retained_lines), dropped_line_nos))
    return result


def generate_corrupted_lines(rng):
    """Yield short synthetic lines over a small alphabet, each with up to three random edits."""
    originals = ["".join(rng.choices("ab🦄", k=rng.randint(4, 16))) for _ in range(40)]
    while True:
        line = rng.choice(originals)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", "a", "é"])
                + line[position + rng.randint(0, 1) :]
            )
        yield line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dropped_lines_match_brute_force(spark, max_edits):
    lines = generate_corrupted_lines(Random(max_edits))
    rows = [
        (doc_id, "\n".join(["the hot line", *(next(lines) for _ in range(5))]))
        for doc_id in range(60)
    ]
    assert collect_sorted_tuples(
        dedup_lines(create_documents_df(spark, rows), max_edits, min_length=6)
    ) == brute_force_dedup(rows, max_edits, 6)


def test_handles_edge_case_rows(spark, sliced):
    long_line = generate_text(0, 20_000)
    shared_line = "a line that several documents share"
    cases = [
        *((doc_id, text, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (20, f"{long_line}\n\n{shared_line}", f"{long_line}\n\n{shared_line}", []),
        (21, f"{long_line[:777]}{long_line[778:]}\n\n \n{shared_line}!", "\n ", [0, 3]),
        *[(22, "twice\ntwice", "twice", [1])] * 2,
        (None, f"{shared_line}\nnameless", "nameless", [0]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "dropped_lines"]
    expected = [
        (doc_id, text, dropped_line_nos) for doc_id, _, text, dropped_line_nos in cases
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "text", "dropped_lines")
        == expected[-1:] + expected[:-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_job_retains_nearly_every_distinct_line_exactly_once(
    spark, sample_dir, sample_docs
):
    result_pdf = (
        deduplicated_lines(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    input_counts, output_counts = (
        Counter(filter(str.strip, "\n".join(texts).split("\n")))
        for texts in (sample_docs, result_pdf.text)
    )
    assert list(result_pdf.index) == sorted(sample_docs.index)
    assert (
        set(output_counts.values()) == {1}
        and output_counts.keys() <= input_counts.keys()
        and len(output_counts) > 0.98 * len(input_counts)
    )
    assert result_pdf.n_dropped.sum() == input_counts.total() - output_counts.total()
