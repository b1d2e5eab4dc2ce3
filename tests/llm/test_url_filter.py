import random
import re

import pytest
from pyspark.sql.functions import array, col, explode

from hingeline.llm import bloom, queries, url_filter
from hingeline.llm.url_filter import evaluate_url_rules
from tests.llm.support import frame, to_sorted_tuples

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def brute_force_url_filter(pages: list[dict], rules: list[dict]) -> list[dict]:
    verdicts = []
    for page in pages:
        address = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host, slash, rest = address.partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (len(rule_name), len(rule["host"]), rule["verdict"], rule_name)
            for rule in rules
            if f".{host}".endswith(f".{rule['host']}")
            and path.startswith(rule["path"] or "")
            for rule_name in [rule["host"] + (rule["path"] or "")]
        ]
        *_, verdict, rule_name = max(matching_rules, default=("allow", None))
        verdicts.append(
            page | {"host": host, "path": path, "rule": rule_name, "verdict": verdict}
        )
    return verdicts


def test_url_verdicts_match_brute_force_without_join_or_shuffle(spark, data_dir, given):
    result_df = queries.url_verdicts(spark, data_dir)
    expected = brute_force_url_filter(given("pages"), queries.URL_RULES)
    assert to_sorted_tuples(result_df, *COLUMNS) == to_sorted_tuples(expected, *COLUMNS)
    assert not re.search(
        "Join|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_known_and_edge_case_urls_get_expected_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/a#b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://É.org/fr/\nx://y": ("É.org", "/fr/\nx://y", "org/fr/", "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
    }
    pages = [{"page_id": i or None, "url": url} for i, url in enumerate(cases)] * 2
    invalid_rules = [{"host": "net", "path": "/EN/"}, {"verdict": "block", "path": "/"}]
    rules_df = frame(spark, queries.URL_RULES * 2 + invalid_rules, RULES)
    expected = [(page["page_id"], *cases[page["url"]]) for page in pages]
    result_df = evaluate_url_rules(frame(spark, pages, PAGES), rules_df)
    assert to_sorted_tuples(result_df, *COLUMNS) == sorted(expected, key=repr)


@pytest.mark.parametrize("filter_bytes", [128, url_filter.FILTER_BYTES])
def test_overlapping_rules_match_brute_force_at_any_filter_size(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(url_filter, "FILTER_BYTES", filter_bytes)
    rng = random.Random(0)

    def make_host():
        return ".".join(rng.choices("abcde", k=rng.randint(1, 4)))

    def make_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    pages = [
        {"page_id": i, "url": f"http://{make_host()}{make_path()}"} for i in range(1500)
    ]
    rules = [
        {
            "verdict": rng.choice(["allow", "block"]),
            "host": make_host(),
            "path": make_path() if i else None,
        }
        for i in range(300)
    ]
    result_df = evaluate_url_rules(
        frame(spark, pages, PAGES), frame(spark, rules, RULES)
    )
    assert to_sorted_tuples(result_df, *COLUMNS) == to_sorted_tuples(
        brute_force_url_filter(pages, rules), *COLUMNS
    )


def test_bloom_cascade_is_exact_despite_high_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FALSE_POSITIVE_RATE", 0.25)
    universe_df = spark.range(2000).select(col("id").cast("string").alias("key"))
    levels = bloom.build_cascade(
        universe_df.where("key like '%7'"), universe_df, n_universe=1
    )
    result_df = universe_df.select(
        explode(bloom.filter_listed_keys(spark, levels, array("key")))
    )
    assert len(levels) > 3
    assert sorted(int(row[0]) for row in result_df.collect()) == list(
        range(7, 2000, 10)
    )


def test_handles_empty_pages_or_rules(spark):
    rules_df = frame(spark, queries.URL_RULES, RULES)
    assert evaluate_url_rules(frame(spark, [], PAGES), rules_df).collect() == []
    pages_df = frame(spark, [{"page_id": 1, "url": "http://a.net/"}], PAGES)
    result_df = evaluate_url_rules(pages_df, frame(spark, [], RULES), default="block")
    assert to_sorted_tuples(result_df, "rule", "verdict") == [(None, "block")]
