import random
from collections import Counter
from itertools import batched, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from hearthcast import storage
from hearthcast.llm import passages, queries
from hearthcast.llm.passage_windows import match_lengths_by_edits, collisions
from hearthcast.llm.passages import PassageDedupSettings, shingle_set
from tests.llm.support import (
    count_row_occurrences,
    find_connected_components,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, collect_rows


def run_passage_removal(spark, rows, settings=PassageDedupSettings()):
    return count_row_occurrences(
        passages.remove_repeated_passages(documents(spark, rows), settings),
        "doc_id",
        "text",
    )


def test_lsh_banding_meets_target_recall():
    bands, rows_per_band = PassageDedupSettings().bands()
    assert (bands, rows_per_band) == (9, 4) and 1 - (
        1 - 0.8**rows_per_band
    ) ** bands >= 0.99


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    paragraph = generate_text(1, 200)
    unique_texts = [generate_text(n, 60) for n in range(2, 9)]
    heavily_edited = replace_words(paragraph, *range(0, 200, 12))
    rows = [
        (1, f"{unique_texts[0]}\n{paragraph}\nShort shared line."),
        (2, f"{paragraph.replace('a', 'A')}\n{unique_texts[1]}\nShort shared line."),
        (
            3,
            f"{unique_texts[2]}\n{replace_words(paragraph, 20, 180)}\n{unique_texts[3]}",
        ),
        (4, heavily_edited),
        (5, f"{unique_texts[4]}\n{unique_texts[4]}"),
        (None, unique_texts[0]),
    ]
    expected = [
        rows[0],
        (2, f"\n{unique_texts[1]}\nShort shared line."),
        (3, f"{unique_texts[2]}\n\n{unique_texts[3]}"),
        rows[3],
        (5, f"{unique_texts[4]}\n"),
        (None, ""),
    ]
    edge_cases = make_edge_case_documents()
    distinct_edge_cases = [(doc_id, text or "") for doc_id, text in set(edge_cases)]
    assert run_passage_removal(spark, rows + edge_cases) == Counter(
        [*expected, *distinct_edge_cases, (9003, "")]
    )


def test_duplicate_rows_keep_one_copy_of_passage(spark):
    text = generate_text(1, 80)
    short_text = generate_text(2, 24)
    rows = (
        [(1, text)] * 3 + [(2, short_text)] * 2 + [(None, f"{text} {short_text}")] * 2
    )
    assert run_passage_removal(spark, rows) == {
        (1, text): 1,
        (1, ""): 2,
        (2, short_text): 2,
        (None, f" {short_text}"): 1,
        (None, ""): 1,
    }


def test_detects_fifty_word_passage_within_longer_lines(spark):
    def make_line(n):
        return f"{generate_text(100 + n, 40 + n)} {generate_text(n % 20, 50)} {generate_text(200 + n, 70)}"

    actual = dict(
        run_passage_removal(spark, [(n, make_line(n)) for n in range(40)]).elements()
    )
    for n in range(20):
        assert actual[n] == make_line(n)
        deduplicated = actual[n + 20]
        assert deduplicated.startswith(
            generate_text(120 + n, 60 + n)
        ) and deduplicated.endswith(generate_text(220 + n, 70))
        assert len(deduplicated.split()) <= len(make_line(n + 20).split()) - 25


def test_removes_entire_duplicate_passage_within_line(spark):
    lengths = [24, 25, 26, 37, 50, 51, 80, 200]
    originals = [
        (n, f"{generate_text(100 + n, 300)} {generate_text(n, size)} end{n}")
        for n, size in enumerate(lengths)
    ]
    contexts = [
        (
            50 + n,
            f"{generate_text(200 + n, 30 + n)} ",
            f" {generate_text(300 + n, 300)}",
        )
        for n in range(len(lengths))
    ]
    duplicates = [
        (doc_id, prefix + generate_text(n, lengths[n]).replace("a", "A") + suffix)
        for n, (doc_id, prefix, suffix) in enumerate(contexts)
    ]
    expected = [
        *originals,
        duplicates[0],
        *((doc_id, prefix + suffix) for doc_id, prefix, suffix in contexts[1:]),
    ]
    assert run_passage_removal(spark, originals + duplicates) == Counter(expected)


def test_removes_near_duplicate_passage_within_line(spark):
    def insert_and_delete_word(text):
        words = text.split()
        return " ".join([*words[:20], "added", *words[20:40], *words[41:]])

    edits = [
        lambda text: replace_words(text, 20, 40),
        lambda text: replace_words(text, 29, 30),
        insert_and_delete_word,
    ]
    originals = [
        (
            n,
            f"{generate_text(1000 + n, 70)} {generate_text(n, 60)} {generate_text(2000 + n, 70)}",
        )
        for n in range(300)
    ]
    contexts = [
        (1000 + n, f"{generate_text(3000 + n, 70)} ", f" {generate_text(4000 + n, 70)}")
        for n in range(300)
    ]
    near_duplicates = [
        (doc_id, prefix + edits[n % 3](generate_text(n, 60)) + suffix)
        for n, (doc_id, prefix, suffix) in enumerate(contexts)
    ]
    actual = dict(run_passage_removal(spark, originals + near_duplicates).elements())
    assert all(actual[doc_id] == text for doc_id, text in originals)
    assert all(
        actual[doc_id].startswith(prefix) and actual[doc_id].endswith(suffix)
        for doc_id, prefix, suffix in contexts
    )
    assert sum(
        actual[doc_id] == prefix + suffix for doc_id, prefix, suffix in contexts
    ) >= 0.95 * len(contexts)


@pytest.mark.parametrize(
    "broken",
    [
        pytest.param({"bucket": "xxhash64(row, at)"}, id="no band collides"),
        pytest.param(
            {"bucket": "0L", "checksums": "X'00000000'"},
            id="all collide with an unrelated text",
        ),
    ],
)
def test_removal_requires_band_collision_and_matching_words(spark, monkeypatch, broken):
    columns = {name: expr(value) for name, value in broken.items()}
    monkeypatch.setattr(
        passages,
        "collisions",
        lambda excerpts: collisions(excerpts.withColumns(columns)),
    )
    rows = [
        (0, generate_text(0, 200)),
        *(
            (
                n,
                f"{generate_text(n, 90)} {generate_text(9, 60)} {generate_text(10 + n, 90)}",
            )
            for n in (1, 2)
        ),
    ]
    assert run_passage_removal(spark, rows) == Counter(rows)


def test_intermediate_tables_deduplicate_passage_words_and_checksums(
    spark, monkeypatch
):
    written_tables = []
    write_table = storage.write_table

    def write_and_capture(df, path):
        table = write_table(df, path)
        written_tables.append((table.columns, table.collect()))
        return table

    monkeypatch.setattr(storage, "write_table", write_and_capture)
    passage = generate_text(9, 300, "abcdefgh")
    rows = [
        (n, f"{generate_text(10 + n, 150)} {passage} {generate_text(50 + n, 150)}")
        for n in range(20)
    ]
    assert [
        doc_id for doc_id, text in run_passage_removal(spark, rows) if passage in text
    ] == [0]
    non_paragraph_tables = [
        table for columns, table in written_tables if "content" not in columns
    ]
    assert repr(non_paragraph_tables).count(" ".join(passage.split()[110:120])) == 1
    n_excerpts = sum(
        len(row.excerpts)
        for columns, table in written_tables
        if "excerpts" in columns
        for row in table
    )
    assert (
        sum(len(table) for columns, table in written_tables if "checksums" in columns)
        < n_excerpts / 10
    )


def test_text_is_not_aligned_with_itself(spark):
    repeated_word_rows = [
        (n, f"{generate_text(n, 60)} {f'la{n} ' * 20}{generate_text(100 + n, 60)}")
        for n in range(20)
    ]
    assert run_passage_removal(
        spark, [*repeated_word_rows, (99, "ha " * 50_000)]
    ) == Counter([*repeated_word_rows, (99, "ha  ")])


@given(*[st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)] * 2)
def test_match_lengths_respect_edit_distance_limit(source, target):
    distance_matrix = [list(range(len(target) + 1))]
    for i, source_word in enumerate(source, 1):
        distance_matrix.append([i])
        for j, target_word in enumerate(target, 1):
            distance_matrix[i].append(
                min(
                    distance_matrix[i - 1][j] + 1,
                    distance_matrix[i][j - 1] + 1,
                    distance_matrix[i - 1][j - 1] + (source_word != target_word),
                )
            )
    match_lengths = match_lengths_by_edits(source, target, 3)
    assert match_lengths[0] == max(
        i for i, distances in enumerate(distance_matrix) if min(distances) == 0
    )
    assert all(
        min(distance_matrix[length]) <= edits
        for edits, length in enumerate(match_lengths)
    )


def test_overlapping_passages_across_documents_match_brute_force(spark):
    rng = random.Random(5)
    source = generate_text(1, 400).split()
    rows, expected, seen = [], [], set()
    for n in range(30):
        words = generate_text(100 + n, 200).split()
        for _ in range(3):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(20, 70)]
        removed_positions = set()
        for start in range(len(words) - 24):
            window = tuple(words[start : start + 25])
            removed_positions.update(range(start, start + 25) if window in seen else ())
            seen.add(window)
        rows.append((n, " ".join(words)))
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    assert [
        text.split() for _, text in sorted(run_passage_removal(spark, rows).elements())
    ] == expected


def test_removes_near_duplicate_of_hard_wrapped_paragraph(spark):
    def wrap(text, width, line_break="\n"):
        return line_break.join(map(" ".join, batched(text.split(), width)))

    first, second, third, fourth = (generate_text(n, 60) for n in range(1, 5))
    prefix = wrap(generate_text(5, 60), 10)
    suffix = wrap(generate_text(6, 60), 10)
    originals = [
        (1, f"{wrap(first, 10)}\n\n{wrap(second, 10)}"),
        (2, third),
        (3, wrap(fourth, 10, "\n\n")),
    ]
    near_duplicates = [
        (4, f"{prefix}\n\n{wrap(replace_words(first, 30), 12)}\n\n{suffix}"),
        (5, f"{generate_text(7, 40)}\n{wrap(replace_words(second, 30), 7)}"),
        (6, wrap(replace_words(third, 30), 9, "\r\n")),
        (7, wrap(replace_words(fourth, 30), 10, "\n\n")),
    ]
    expected = [
        (4, f"{prefix}\n\n\n\n{suffix}"),
        (5, f"{generate_text(7, 40)}\n"),
        (6, ""),
        (7, ""),
    ]
    assert run_passage_removal(spark, originals + near_duplicates) == Counter(
        originals + expected
    )


@pytest.mark.parametrize("tile", [256, 4])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile):
    # Similarity is not transitive: adjacent texts in a chain are similar, but the endpoints are not.
    texts = [
        replace_words(generate_text(seed, 150), *range(3, 3 + 7 * n_edits, 7))
        for seed in (1, 2)
        for n_edits in (*range(12), 20)
    ]
    shingles = [shingle_set(text.encode(), 5) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(range(len(texts)), similar_pairs)
    expected = Counter(
        (n, text if n == min(components[n]) else "") for n, text in enumerate(texts)
    )
    assert len({min(component) for component in components.values()}) == 4
    assert (
        run_passage_removal(
            spark,
            list(enumerate(texts)),
            PassageDedupSettings(min_words=150, tile=tile),
        )
        == expected
    )


def test_job_flags_all_later_duplicates_and_preserves_originals(spark, tiny_tables):
    actual = {
        row["doc_id"]: row
        for row in collect_rows(queries.repeated_passages(spark, tiny_tables))
    }
    seen_by_size = {25: set(), 12: set()}
    for row in sorted(
        read_rows(tiny_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        words, has_repeats = row["text"].encode().lower().split(), {}
        for size, seen in seen_by_size.items():
            windows = list(zip(*(words[offset:] for offset in range(size))))
            n_before = len(seen)
            seen.update(windows)
            has_repeats[size] = len(seen) < n_before + len(windows)
        assert actual[row["doc_id"]]["has_repeats"] or not has_repeats[25]
        assert actual[row["doc_id"]]["text"] == row["text"] or has_repeats[12]
    assert any(row["has_repeats"] for row in actual.values())
