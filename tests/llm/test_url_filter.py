"""Tests URL verdicts against a brute-force match of every URL to every rule. All URLs are synthetic."""

import duckdb
import pytest
from pyspark.sql.functions import array, col

from cubeloom.llm.bloom_cascade import cascade_contains, build_cascade, hashed_key
from cubeloom.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from cubeloom.llm.url_filter import apply_url_rules
from cubeloom.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

RULE_SCHEMA = "verdict string, host string, path string"
LONG_PATH = "/es/" + "x/" * 50_000
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?q=/es/": ("example.org", "", None, "allow"),
    "http://A.Example.ORG/es/1#top": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.com/de/?u=y://a.org/": ("É.com", "/de/", "com/de/", "block"),
    "http://com/de": ("com", "/de", None, "allow"),
    "http://a.tie.net/": ("a.tie.net", "/", "tie.net", "block"),
    f"http://example.org{LONG_PATH}": (
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
}


def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark):
    keys_df = spark.range(60_000).withColumn("key", hashed_key(col("id")))
    levels = build_cascade(keys_df.filter("id % 20 = 0"), keys_df.union(keys_df))
    membership_df = keys_df.withColumn(
        "is_listed", cascade_contains(levels, array("key"))[0]
    )
    assert membership_df.filter("is_listed <> (id % 20 = 0)").isEmpty()
    assert len(levels) > 1
    assert sum(level.words.nbytes for level in levels) < 3 * 3000


@pytest.mark.parametrize("rules_per_cascade", [100, 5])
def test_handles_edge_case_urls_and_rules(spark, rules_per_cascade):
    conflicting_rules = [("allow", "tie.net", None), ("block", "TIE.net", "")]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/E"),
        ("maybe", "org", "/E"),
    ]
    rules_df = create_local_dataframe(
        spark,
        [*URL_RULES, URL_RULES[1], *conflicting_rules, *invalid_rules],
        RULE_SCHEMA,
    )
    rows = [(i, url, "extra", 1) for i, url in enumerate(CASES)]
    pages_df = create_local_dataframe(
        spark, rows * 2, "no int, url string, host string, rule int"
    )
    result_df = apply_url_rules(pages_df, rules_df, rules_per_cascade=rules_per_cascade)
    expected = [(i, *outcome) for i, outcome in enumerate(CASES.values())]
    assert collect_sorted_rows(
        result_df, "no", "host", "path", "rule", "verdict"
    ) == sorted(expected * 2)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_tables(spark):
    rules_df = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    pages_df = create_local_dataframe(spark, [("http://a.org/",)], "url string")
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    unmatched_df = apply_url_rules(pages_df, rules_df.limit(0), default="block")
    assert collect_sorted_rows(unmatched_df, "rule", "verdict") == [(None, "block")]


def test_verdicts_match_reference_sql_on_generated_pages(spark, test_data):
    with duckdb.connect() as conn:
        conn.read_parquet(str(test_data / "sf0.1/pages.parquet")).create_view("pages")
        expected = conn.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(url_verdicts(spark, str(test_data / "sf0.1")).toArrow(), expected)
