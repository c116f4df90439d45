"""URL filter tests. The URLs and their labels are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from meterworks.llm import queries
from meterworks.llm.url_filter import classify_urls, mine_rules
from tests.llm.support import uses_python_udf, read_parquet_rows, table
from tests.support import assert_same_rows

URL_LIST_ENTRIES = [
    (entry["verdict"], entry["host"], entry["path"]) for entry in queries.URL_LIST
]
WORDS = ["".join(letters) for letters in itertools.product("abcdefg", repeat=2)]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. A URL is blocked only if it contains "casino", or both "free" and "bets"."""
    rng = random.Random(seed)
    hosts = ["casino", "free", "news", "shop", "wiki", "blog"]
    topics = ["bets", "maps", "food", "help"]
    samples = [
        (rng.choice(hosts), rng.choice(topics), rng.choice(["org", "info"]))
        for _ in range(count)
    ]
    return [
        (
            f"https://{host}.{tld}/{topic}/{i}",
            host == "casino" or (host, topic) == ("free", "bets"),
        )
        for i, (host, topic, tld) in enumerate(samples)
    ]


def make_examples_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def run_url_filter(spark, pages, list_entries, rules_df):
    list_entries = table(
        spark, list_entries, verdict=pa.string(), host=pa.string(), path=pa.string()
    )
    return classify_urls(
        table(spark, pages, page_id=pa.int64(), url=pa.string()), list_entries, rules_df
    )


def expected_list_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matches = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_LIST_ENTRIES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def make_path_examples_df(spark, paths):
    return make_examples_df(
        spark, [("http://1/" + "/".join(words), blocked) for words, blocked in paths]
    )


def expected_minimal_rules(paths: list[tuple[list[str], bool]]) -> list[tuple]:
    """Return the minimal rules with their support and confidence by counting every token subset of every path."""
    total_counts, support = Counter(), Counter()
    for words, blocked in paths:
        tokens = sorted(f"path:{word}" for word in words)
        subsets = [
            subset
            for size in range(len(tokens))
            for subset in itertools.combinations(tokens, size + 1)
        ]
        total_counts.update(subsets)
        support.update(subsets if blocked else [])
    minimal_rules = []
    for rule in sorted(support, key=len):
        if (
            support[rule] >= 5
            and support[rule] / total_counts[rule] >= 0.8
            and not any(map(set(rule).issuperset, minimal_rules))
        ):
            minimal_rules.append(rule)
    return [
        (rule, support[rule], support[rule] / total_counts[rule])
        for rule in minimal_rules
    ]


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    noisy_examples = [
        (url, blocked != (i % 25 == 0))
        for i, (url, blocked) in enumerate(generate_labelled_urls(1, 900))
    ]
    rules_df = mine_rules(
        make_examples_df(
            spark, [*noisy_examples, (None, True), ("http://news.org/", None)]
        )
    )

    total_counts, support = Counter(), Counter()
    for url, blocked in noisy_examples:
        _, host, tld, topic = re.findall("[a-z]+", url)
        tokens = sorted([f"host:{host}", f"host:{tld}", f"path:{topic}"])
        for subset in (
            subset
            for size in (1, 2, 3)
            for subset in itertools.combinations(tokens, size)
        ):
            total_counts[subset] += 1
            support[subset] += blocked
    strong_rules = [
        rule
        for rule in total_counts
        if support[rule] >= max(5, 0.8 * total_counts[rule])
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    assert sorted(minimal_rules) == [("host:casino",), ("host:free", "path:bets")]
    expected_rules = [
        (rule, support[rule], support[rule] / total_counts[rule])
        for rule in minimal_rules
    ]
    assert_same_rows(rules_df.drop("index_token"), expected_rules)

    holdout_examples = [
        *generate_labelled_urls(2, 200),
        ("http://casino.org/fr/", False),
    ]
    verdicts_df = run_url_filter(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(holdout_examples)],
        URL_LIST_ENTRIES,
        rules_df,
    )
    assert not uses_python_udf(verdicts_df)
    expected = [
        (page_id, "block" if blocked else "allow")
        for page_id, (_, blocked) in enumerate(holdout_examples)
    ]
    assert_same_rows(verdicts_df.select("page_id", "verdict"), expected)


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    rules_df = mine_rules(
        make_examples_df(spark, [("http://x/" + "/".join(WORDS), True)] * 6)
    )
    tokens = ["host:x", *(f"path:{word}" for word in WORDS)]
    assert_same_rows(rules_df, [((token,), token, 6, 1.0) for token in tokens])
    assert (
        mine_rules(
            make_path_examples_df(spark, [(WORDS, True), (WORDS, False)] * 6)
        ).collect()
        == []
    )


def test_low_confidence_tokens_combine_into_rule_in_long_urls(spark):
    template, pair = WORDS[:13], ["free", "bets"]
    paths = (
        [(template + pair, True)] * 4
        + [(pair, True)] * 2
        + [(template, True)] * 2
        + [(template, False)] * 3
    )
    paths += [(["free"], False), (["bets"], False)] * 20
    rules_df = mine_rules(make_path_examples_df(spark, paths))
    assert expected_minimal_rules(paths) == [(("path:bets", "path:free"), 6, 1.0)]
    assert_same_rows(rules_df.drop("index_token"), expected_minimal_rules(paths))
    assert (
        run_url_filter(spark, [(1, "http://new.org/bets/free")], [], rules_df)
        .first()
        .verdict
        == "block"
    )


def test_rules_for_long_and_short_urls_match_brute_force(spark):
    rng = random.Random(3)
    samples = [rng.sample(WORDS[:14], rng.choice([3, 5, 7, 10, 13])) for _ in range(90)]
    paths = [(words, rng.random() < 0.5) for words in samples]
    expected = expected_minimal_rules(paths)
    assert max(len(rule) for rule, _, _ in expected) > 4
    assert_same_rows(
        mine_rules(make_path_examples_df(spark, paths)).drop("index_token"), expected
    )


@pytest.mark.parametrize("template", [[], WORDS[4:]], ids=["short", "long"])
def test_mines_four_token_rule(spark, template):
    hard_negatives = [
        ([*words, *template], False) for words in itertools.combinations(WORDS[:4], 3)
    ]
    rules_df = mine_rules(
        make_path_examples_df(
            spark, [(WORDS[:4] + template, True), *hard_negatives] * 5
        )
    )
    assert_same_rows(
        rules_df.drop("index_token"),
        [(tuple(f"path:{word}" for word in WORDS[:4]), 5, 1.0)],
    )


def test_applies_longest_matching_list_entry_to_edge_case_urls(spark):
    urls = [
        "http://a.EXAMPLE.net/en/1?x#y",
        "http://example.net/EN/",
        "http://a.net",
        "http://a.net?q=/",
        None,
        "",
    ]
    urls += [
        "example.com/de/",
        "x://notexample.com/de/",
        "://net/",
        "http://É.org/fr/\n",
        "http://a.net:80/",
    ]
    urls += [
        "a?b=http://example.com/de/http://c.org/fr/",
        f"http://{'a.' * 20_000}net/",
    ]
    pages = [*enumerate(urls), (0, urls[0])]
    empty_rules_df = mine_rules(make_examples_df(spark, []))
    verdicts_df = run_url_filter(
        spark,
        [*pages, (None, urls[0])],
        [*URL_LIST_ENTRIES, *URL_LIST_ENTRIES, (None, None, None)],
        empty_rules_df,
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *expected_list_verdict(url), None, None) for page_id, url in pages],
    )
    assert run_url_filter(spark, [], [], empty_rules_df).collect() == []


def test_urls_with_duplicate_ids_are_classified_independently(spark):
    rules_df = mine_rules(make_examples_df(spark, [("http://casino/", True)] * 6))
    pages = [
        (1, "http://a.net/"),
        (1, "http://a.org/fr/"),
        (1, "http://casino/"),
        (1, "http://b.org/"),
        (1, None),
    ]
    assert_same_rows(
        run_url_filter(spark, pages, URL_LIST_ENTRIES, rules_df).select(
            "host", "rule", "verdict"
        ),
        [
            ("a.net", "net/", "block"),
            ("a.org", "org/fr/", "allow"),
            ("casino", None, "block"),
            ("b.org", None, "allow"),
            ("", None, "allow"),
        ],
    )


def test_url_verdicts_query_applies_url_list(spark, data_dirs):
    pages = read_parquet_rows(data_dirs["small"], "pages", "page_id", "url")
    expected = {page_id: expected_list_verdict(url) for page_id, url in pages}
    actual = queries.url_verdicts(spark, data_dirs["small"]).collect()
    assert {row.page_id: row[1:4] for row in actual} == {
        page_id: row[:3] for page_id, row in expected.items()
    }
    assert all(
        row.verdict == expected[row.page_id][3]
        for row in actual
        if row.rule or not row.mined_rule
    )
