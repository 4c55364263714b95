import random

import pytest

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    sort_by_id,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import lines, queries


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_deduplicate_lines(docs, max_edits, min_length):
    def is_near_duplicate(left, right):
        comparable = (
            min(len(left), len(right)) >= min_length
            and abs(len(left) - len(right)) <= max_edits
        )
        return comparable and levenshtein(left, right) <= max_edits

    seen, result = set(), []
    for doc_id, text in sort_by_id(docs):
        doc_lines = [] if text is None else text.split("\n")
        kept_lines = []
        n_near = 0
        for line in doc_lines:
            if not line.strip():
                kept_lines.append(line)
            elif line not in seen:
                has_near_match = any(
                    is_near_duplicate(line, seen_line) for seen_line in seen
                )
                kept_lines = kept_lines + [line] * (not has_near_match)
                n_near = n_near + has_near_match
                seen.add(line)
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
                n_near,
            )
        )
    return sort_rows(result)


def generate_similar_lines(seed):
    """Generate documents of short lines over a tiny alphabet, so that every edit type occurs at every position."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            "\n".join(
                "".join(rng.choices("ab😀", k=rng.randrange(10))) for _ in range(8)
            ),
        )
        for doc_id in rng.sample(range(1000), 50)
    ]


@pytest.mark.parametrize("bounds", [(0, 4), (1, 4), (2, 4), (2, 1)])
def test_deduplicated_lines_match_brute_force(spark, bounds):
    docs = generate_similar_lines(bounds[0]) + make_edge_case_rows()
    assert rows(
        lines.deduplicate_lines(create_documents_df(spark, docs), *bounds)
    ) == brute_force_deduplicate_lines(docs, *bounds)


def test_query_applies_edit_distance_threshold_to_shortest_lines(spark, tmp_path):
    docs = [(-2, "xy\npq"), (-1, "y\np\nz\nzz")] + generate_similar_lines(3)
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(
        queries.deduplicated_lines(spark, str(tmp_path))
    ) == brute_force_deduplicate_lines(docs, 1, 1)


def test_skewed_segments_do_not_change_results(spark, monkeypatch, nothing_is_small):
    monkeypatch.setattr(lines, "VARIANTS_PER_TASK", 100)
    docs = generate_similar_lines(5) + [
        (2000 + n, f"Posted in the forum by member {n * 37}") for n in range(60)
    ]
    assert rows(
        lines.deduplicate_lines(create_documents_df(spark, docs), 1, 4)
    ) == brute_force_deduplicate_lines(docs, 1, 4)


def test_filter_updates_lengths_and_drops_emptied_documents(spark):
    long_line = generate_text(1, 30_000)
    texts = [
        f"{long_line}\nAll rights reserved.",
        f"All rights reserved!\n\nnew\n{long_line[:999]}{long_line[1000:]}",
        long_line,
        None,
    ]
    docs_df = create_documents_df(
        spark,
        [(n, text, -1) for n, text in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    deduplicated_df = lines.drop_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, texts[0], len(texts[0])),
        (1, "\nnew", 4),
        (3, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(lines.deduplicate_lines(create_documents_df(spark, []))) == []
