import random
import re
from collections import Counter, defaultdict

from hingeline.llm import queries
from hingeline.llm.quality_rules import (
    QualityRules,
    clean_documents,
    evaluate_quality_rules,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_REGEX,
    document,
    frame,
    generate_text,
    to_sorted_tuples,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COLUMNS = ("doc_id", *METRIC_COLUMNS, "base_failed", "n_words_left", "kept")


def compute_text_metrics(text: str) -> dict:
    words = WORD_REGEX.findall(text)
    lines = [line for line in text.split("\n") if WORD_REGEX.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    values = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return dict(zip(METRIC_COLUMNS, values))


def brute_force_quality_filter(documents: list[dict]) -> list[dict]:
    def normalize_lines(row):
        lines = (
            " ".join(WORD_REGEX.findall(line))
            for line in (row["text"] or "").split("\n")
        )
        return [re.sub("[0-9]+", "0", line.lower()) for line in lines if line]

    texts_by_line, results = defaultdict(set), []
    for row in documents:
        for line in normalize_lines(row):
            texts_by_line[row["source"], line].add(row["text"])
    for row in documents:
        metrics = compute_text_metrics(row["text"] or "")
        n_words = metrics["n_words"]
        content_lines = [
            line
            for line in normalize_lines(row)
            if len(texts_by_line[row["source"], line]) <= 4
        ]
        n_words_left = sum(len(WORD_REGEX.findall(line)) for line in content_lines)
        failed = n_words < 20 or 100 * metrics["n_repeat_words"] > 30 * n_words
        kept = not failed and n_words_left >= max(20, 0.3 * n_words)
        results.append(
            row
            | metrics
            | {"base_failed": failed, "n_words_left": n_words_left, "kept": kept}
        )
    return results


def test_query_matches_brute_force(spark, data_dir, given):
    actual = queries.quality_rule_verdicts(spark, data_dir)
    assert to_sorted_tuples(actual, *COLUMNS) == to_sorted_tuples(
        brute_force_quality_filter(given("documents")), *COLUMNS
    )


def test_edge_case_documents_and_overlapping_repeats_match_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randint(7, 70))) for _ in range(80)
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        document(100 + i, text) for i, text in enumerate(repetitive_texts)
    ]
    actual = evaluate_quality_rules(frame(spark, rows))
    assert to_sorted_tuples(actual, *COLUMNS) == to_sorted_tuples(
        brute_force_quality_filter(rows), *COLUMNS
    )


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(
    spark, no_broadcasts
):
    boilerplate = generate_text(99, 60, words_per_line=60)
    shop_rows = [
        document(i, f"{generate_text(i, 50)}\nPAGE  {i} of 9\n{boilerplate}", "shop")
        for i in range(6)
    ]
    low_content_row = document(6, f"only three words\n{boilerplate}", "shop")
    blog_row = document(7, f"{generate_text(7, 50)}\n\n{boilerplate}", "blog")
    duplicates = [document(i, generate_text(8, 50), "shop") for i in range(10, 20)]
    documents = frame(
        spark, [*shop_rows, low_content_row, blog_row, *duplicates, document(30, None)]
    )

    cleaned = clean_documents(documents)
    expected = [document(i, generate_text(i, 50)) for i in range(6)] + [
        blog_row,
        *duplicates,
    ]
    assert cleaned.columns == documents.columns
    assert to_sorted_tuples(cleaned, "doc_id", "text") == to_sorted_tuples(
        expected, "doc_id", "text"
    )


def test_line_at_document_frequency_threshold_is_not_removed(spark):
    rows = [document(i, generate_text(i, 30) + "\nshared" * (i < 5)) for i in range(10)]
    actual = evaluate_quality_rules(
        frame(spark, rows), rules=QualityRules(max_line_documents=5)
    )
    assert to_sorted_tuples(actual, "removed_lines") == [([],)] * 10


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    boilerplate, line_in_five_docs, line_in_four_docs = (
        generate_text(20_000 + i, 60, words_per_line=60) for i in range(3)
    )
    texts = [f"{generate_text(i, 50)}\n{boilerplate}" for i in range(9)] + [
        f"only three words\n{boilerplate}"
    ]
    texts += [f"{generate_text(i, 50)}\n{line_in_five_docs}" for i in range(10, 15)]
    texts += [f"{generate_text(i, 50)}\n{line_in_four_docs}" for i in range(15, 19)]
    texts += [generate_text(i, 20) for i in range(19, 20_000)]
    actual = evaluate_quality_rules(
        frame(spark, [document(i, text) for i, text in enumerate(texts)])
    )

    expected = (
        [([2], True)] * 9 + [([1], False)] + [([2], True)] * 5 + [([], True)] * 19_985
    )
    assert [
        (row.removed_lines, row.kept) for row in actual.orderBy("doc_id").collect()
    ] == expected


def test_document_on_multiple_hosts_is_cleaned_per_host(spark):
    body = generate_text(50, 60)
    footer = generate_text(51, 10)
    rows = [document(i, f"{generate_text(i, 50)}\n{footer}", "shop") for i in range(5)]
    rows += [
        document(i, f"{generate_text(i, 50)}\n{body}", "farm") for i in range(5, 10)
    ]
    rows += [document(20, f"{body}\n{footer}", host) for host in ("shop", "farm", None)]
    cleaned = clean_documents(frame(spark, rows)).where("doc_id = 20")
    assert to_sorted_tuples(cleaned, "source", "text") == [
        ("shop", body),
        (None, f"{body}\n{footer}"),
    ]


def test_empty_input(spark):
    assert clean_documents(frame(spark, [])).collect() == []
