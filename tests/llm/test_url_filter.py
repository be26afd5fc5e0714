"""Test the URL classifier and its allow/block rules. All URLs here are synthetic."""

import random

import pytest

from afterbell.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.comparing import assert_same_rows

LENIENT_MODEL = UrlModel(-3.0, [0.0], [0.0])
RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "a.org", "/"),
    UrlRule(BLOCK, "org", "/x/"),
]


def make_labelled_urls(spark, seed: int, count: int):
    rng = random.Random(seed)

    def generate_example() -> tuple:
        host_prefix = f"{rng.getrandbits(24):x}"
        category = rng.randrange(6)
        topic = rng.choice(
            ["casino", "pills"] if category == 0 else ["news", "garden", "school"]
        )
        path_segment = (
            "free-spins" if category == 1 else rng.choice(["about", "blog", "2024"])
        )
        return (
            f"https://{host_prefix}-{topic}.example/{path_segment}/{rng.randrange(999)}",
            int(category < 2),
        )

    return spark.createDataFrame(
        [generate_example() for _ in range(count)], "url string, label int"
    )


def test_classifies_unseen_urls_by_host_and_path_without_python_udfs_or_shuffle(
    spark, capsys
):
    classified = classify_urls(
        make_labelled_urls(spark, 2, 500),
        fit_url_model(make_labelled_urls(spark, 1, 400)),
    )
    assert classified.filter("(verdict = 'block') = (label = 1)").count() >= 495
    classified.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "é" * 200_000
    cases = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        ("http://É.net:80/a://b", "É.net:80", "/a://b", None, ALLOW),
        ("http://a.org/x/", "a.org", "/x/", "org/x/", BLOCK),
        (f"://net{long_path}", "net", long_path, "net/", BLOCK),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    rows = [(url, 1, 2) for url, *_ in cases]
    pages = spark.createDataFrame(rows, "url string, host int, rule int")
    classified = classify_urls(pages, LENIENT_MODEL, RULES)
    assert_same_rows(classified.select("url", "host", "path", "rule", "verdict"), cases)
    assert classify_urls(pages.limit(0), LENIENT_MODEL, RULES).isEmpty()


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [
        ([], ALLOW),
        ([(None, 1), ("http://a", None)], ALLOW),
        ([("http://a", 1)] * 2, BLOCK),
    ],
)
def test_verdict_is_constant_when_trained_on_fewer_than_two_classes(
    spark, examples, verdict
):
    model = fit_url_model(spark.createDataFrame(examples, "url string, label int"))
    assert {
        row.verdict
        for row in classify_urls(make_labelled_urls(spark, 3, 20), model).collect()
    } == {verdict}
