"""URL verdicts by curated and mined rules; all hosts are made up."""

import random
from itertools import combinations

import pytest

from gradeflow.llm.url_rules import CURATED, judge_urls, mine_rules

LABELLED = "url string, bad boolean"
PAGES = "page_id long, url string, verdict string, host int"


def verdicts(spark, urls, labelled=()):
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(urls)], PAGES)
    rows = judge_urls(pages, spark.createDataFrame(list(labelled), LABELLED)).collect()
    return {r.page_id: tuple(r)[1:] for r in rows}


def test_longest_curated_rule_decides(spark):
    urls = [
        "http://a.EXAMPLE.net/en/1?x=/fr/",
        "https://example.net/de/1",
        "http://myexample.net/en/",
        "http://net",
        "ftp://www.example.com/de/a#b",
        "http://example.com/dean",
        "http://b.org/fr/",
        "http://b.org?/fr/",
        "example.net/en/",
        None,
        "",
        "http://É.net/" + "x/" * 40_000,
    ]
    assert list(verdicts(spark, urls).values()) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de/1", "net/", "block"),
        ("myexample.net", "/en/", "net/", "block"),
        ("net", "", None, "allow"),
        ("www.example.com", "/de/a", "example.com/de/", "block"),
        ("example.com", "/dean", None, "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"),
        ("b.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("É.net", "/" + "x/" * 40_000, "net/", "block"),
    ]


@pytest.fixture(scope="module")
def labelled():
    """Pages of made-up hosts that are bad where a shop's path says pills."""
    draw = random.Random(3)
    rows = []
    for i in range(1500):
        host, folder = draw.choice(["shop", "news", "blog"]), draw.choice(["pills", "books", "games"])
        bad = draw.random() < (0.95 if (host, folder) == ("shop", "pills") else 0.1)
        rows.append((f"http://{host}{draw.randrange(3)}.{host}.test/{folder}/{i}", bad))
    return rows + [(None, True), ("http://x.test/", None)]


def test_mined_rules_are_the_frequent_confident_combinations(spark, labelled):
    found = {tuple(sorted(r.tokens)): r.confidence for r in mine_rules(spark.createDataFrame(labelled, LABELLED)).collect()}
    counts = {}
    for url, bad in labelled:
        if url is None or bad is None:
            continue
        host, *folders = url.removeprefix("http://").split("/")
        tokens = sorted({f".{label}" for label in host.split(".")} | {f"/{folder}" for folder in folders})
        for size in range(1, len(tokens) + 1):
            for chosen in combinations(tokens, size):
                all_, bad_ = counts.get(chosen, (0, 0))
                counts[chosen] = (all_ + 1, bad_ + bad)
    expected = {tokens: bad / all_ for tokens, (all_, bad) in counts.items() if bad >= 20 and bad / all_ >= 0.8}
    assert found == pytest.approx(expected) and (".shop", "/pills") in found


def test_unknown_urls_follow_mined_rules(spark, labelled):
    urls = ["https://new.shop.test/en/pills.html", "https://new.shop.test/en/books", "http://news.test/pills", "http://shop.net/pills"]
    found = verdicts(spark, urls + urls[:1], labelled)
    assert [found[i][-1] for i in range(5)] == ["block", "allow", "allow", "block", "block"]
    assert found[3][2] == "net/" in CURATED


def test_long_repeated_paths_do_not_multiply_combinations(spark):
    rows = [(f"http://spam.test/{'/'.join(f'word{w}' for w in range(60))}/{i}", True) for i in range(100)]
    # Each common token is a rule of its own, and no longer rule is needed.
    found = [tuple(row["tokens"]) for row in mine_rules(spark.createDataFrame(rows, LABELLED)).collect()]
    assert sorted(found) == sorted([(".spam",), (".test",), *((f"/word{w}",) for w in range(60))])


def test_long_paths_hide_no_combination(spark):
    # Made-up pages: each of twelve folders is bad only together with pills.
    folders = [f"a{i}" for i in range(12)]
    rows = [(f"http://x.test/{'/'.join([*folders, last])}/{i}", last == "pills") for i in range(40) for last in ("pills", "books")]
    rows += [(f"http://y.test/shop/{last}/{i}", False) for i in range(40) for last in ("pills", "news")]
    found = [tuple(row["tokens"]) for row in mine_rules(spark.createDataFrame(rows, LABELLED)).collect()]
    assert sorted(found) == sorted([(".x", "/pills"), *((f"/{folder}", "/pills") for folder in folders)])
    urls = ["http://new.test/a3/pills", "http://new.test/a11/pills", "http://new.test/a3/books", "http://new.test/shop/pills"]
    assert [row[-1] for row in verdicts(spark, urls, rows).values()] == ["block", "block", "allow", "allow"]


def test_no_pages_give_no_rows(spark):
    assert verdicts(spark, []) == {}
