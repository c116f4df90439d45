"""Filter URLs with an explicit allow/block list, falling back to association rules mined from labelled examples.

FP-growth finds the sets of URL tokens that are frequent in blocked examples. Itemsets that meet the support and
confidence thresholds, and contain no shorter rule, become rules. Rules are matched through an inverted index keyed
on each rule's rarest token, so a URL is only checked against rules it could match. Everything runs in the JVM.

FP-growth enumerates every subset of a frequent itemset, which is too expensive for long URLs. Those are mined
level-wise instead, extending an itemset only while it can still produce a new rule. Neither method misses a rule.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from meterworks.errors import InvalidArgument
from meterworks.llm import urls
from meterworks.llm.expressions import ascii_lower
from meterworks.llm.frames import configure_session, stored
from meterworks.operators.frames import with_columns_computed_once
from meterworks.session import get_fixed_partition_count

ALLOW, BLOCK = "allow", "block"

_PAGE_KEY_COLUMNS = ["page_id", "url_hash"]
# Baskets with at most this many tokens are mined with FP-growth. The threshold does not affect the resulting rules.
_SHORT_BASKET_SIZE = 8


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for rule mining.

    A rule must reach `min_confidence`, and the blocked URLs it matches must number at least `min_examples` and make
    up at least `min_support` of all labelled URLs.
    """

    min_support: float = 0.001
    min_examples: int = 5
    min_confidence: float = 0.8

    def __post_init__(self):
        if not (
            0 <= self.min_support <= 1
            and 0 < self.min_confidence <= 1
            and self.min_examples >= 1
        ):
            raise InvalidArgument(
                "support and confidence are shares, and a rule needs at least one example"
            )


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL, each prefixed with its part, such as `host:casino`. Digits are ignored."""

    def tokenize(part: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    parts = {"host": urls.host(url), "path": urls.path(url), "query": urls.query(url)}
    return array_distinct(
        concat(*(tokenize(part, text) for part, text in parts.items()))
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's `tokens`."""
    candidates = df.withColumn("index_token", explode("tokens")).join(
        rules, "index_token"
    )
    return candidates.filter(
        forall("rule_tokens", lambda token: array_contains("tokens", token))
    )


def _confidence() -> Column:
    return col("support") / col("urls")


def _build_baskets(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return `blocked` and the sorted matching `items` for each example that contains any of `tokens`."""
    matched = examples.select(
        "example", "blocked", explode("tokens").alias("token")
    ).join(tokens, "token")
    return (
        matched.groupBy("example", "blocked")
        .agg(sort_array(collect_list("token")).alias("items"))
        .drop("example")
    )


def _prune_itemsets(itemsets: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep the itemsets whose immediate subsets are all in `previous_level` and each match more allowed URLs.

    A token that excludes no allowed URL cannot raise the confidence of an itemset or of any of its supersets.
    """
    allowed = col("urls") - col("support")
    subsets = explode(transform("items", lambda token: array_remove("items", token)))
    parents = previous_level.select(
        col("items").alias("subset"), allowed.alias("allowed_before")
    )
    narrower = (
        itemsets.withColumn("subset", subsets)
        .join(parents, "subset")
        .filter(allowed < col("allowed_before"))
    )
    return (
        narrower.groupBy(itemsets.columns)
        .count()
        .filter(col("count") == size("items"))
        .drop("count")
    )


def _mine_itemsets_levelwise(
    examples: DataFrame, tokens: DataFrame, min_count: float, config: RuleMiningConfig
) -> Iterator[DataFrame]:
    """Yield, for each size from two, the itemsets of `tokens` that are minimal rules over all examples."""
    counts = count("*").alias("urls"), count_if("blocked").alias("support")
    baskets = stored(
        _build_baskets(examples, tokens)
        .groupBy(col("items").alias("rest"))
        .agg(*counts)
    )
    is_confident = _confidence() >= config.min_confidence

    def extend_itemsets(df: DataFrame) -> DataFrame:
        remaining = F.slice("rest", col("at") + 2, size("rest")).alias("rest")
        exploded = df.select("*", posexplode("rest").alias("at", "token"))
        return exploded.select(
            array_append("items", col("token")).alias("items"),
            remaining,
            "urls",
            "support",
        )

    frontier = tokens.select(array("token").alias("items"), "urls", "support")
    occurrences = extend_itemsets(
        baskets.withColumn("items", array().cast("array<string>"))
    )
    while not frontier.isEmpty():
        occurrences = extend_itemsets(
            stored(occurrences.join(frontier, "items", "left_semi"))
        )
        itemsets = occurrences.groupBy("items").agg(
            F.sum("urls").alias("urls"), F.sum("support").alias("support")
        )
        level = stored(
            _prune_itemsets(itemsets.filter(col("support") >= min_count), frontier)
        )
        yield level.filter(is_confident).select("items")
        frontier = level.filter(~is_confident)


def _generate_candidate_rules(
    examples: DataFrame, tokens: DataFrame, min_count: float, config: RuleMiningConfig
) -> DataFrame | None:
    """Return candidate itemsets of `tokens`, each with its rarest token, or None if there is nothing to mine.

    An itemset that occurs in no long basket gets all its support from short baskets, so FP-growth finds it.
    """
    baskets = stored(_build_baskets(examples.filter("blocked"), tokens))
    short_baskets = baskets.filter(size("items") <= _SHORT_BASKET_SIZE)
    long_baskets = baskets.filter(size("items") > _SHORT_BASKET_SIZE)
    itemset_dfs = []
    if (basket_count := short_baskets.count()) >= min_count:
        num_partitions = get_fixed_partition_count(examples.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count, numPartitions=num_partitions
        )
        itemset_dfs.append(fp_growth.fit(short_baskets).freqItemsets.select("items"))
    if not long_baskets.isEmpty():
        long_url_tokens = long_baskets.select(
            explode("items").alias("token")
        ).distinct()
        itemset_dfs.extend(
            _mine_itemsets_levelwise(
                examples,
                stored(tokens.join(long_url_tokens, "token")),
                min_count,
                config,
            )
        )
    if not itemset_dfs:
        return None
    itemsets = reduce(DataFrame.union, itemset_dfs).filter(size("items") > 1)
    exploded = itemsets.select(
        sort_array("items").alias("rule_tokens"), explode("items").alias("token")
    )
    rarest_token = F.min(struct("urls", "token"))["token"].alias("index_token")
    return stored(
        exploded.join(tokens, "token").groupBy("rule_tokens").agg(rarest_token)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are strict supersets of another rule, which already blocks every URL they match."""
    matches = _match_rules(rules.select(col("rule_tokens").alias("tokens")), rules)
    redundant = matches.filter(size("tokens") > size("rule_tokens")).select(
        col("tokens").alias("rule_tokens")
    )
    return rules.join(redundant, "rule_tokens", "left_anti")


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine blocking rules from all rows of `labelled` (`url`, `blocked`).

    Each rule has its `rule_tokens`, the `index_token` it is indexed by, its `support` in blocked URLs and its
    `confidence`. Rows with a null label are ignored, null URLs have no tokens, and duplicate rows are counted. The
    result is empty if there are too few blocked examples.
    """
    spark = configure_session(labelled.sparkSession)
    tokenized = labelled.filter(isnotnull("blocked")).select(
        url_tokens(col("url")).alias("tokens"), "blocked"
    )
    examples = stored(tokenized.withColumn("example", monotonically_increasing_id()))
    min_count = max(config.min_examples, config.min_support * examples.count())
    counts = count("*").alias("urls"), count_if("blocked").alias("support")
    is_frequent = col("support") >= min_count
    is_confident = _confidence() >= config.min_confidence
    rule_columns = (
        "rule_tokens",
        "index_token",
        "support",
        _confidence().alias("confidence"),
    )

    by_token = examples.select("blocked", explode("tokens").alias("token")).groupBy(
        "token"
    )
    tokens = stored(by_token.agg(*counts).filter(is_frequent))
    singletons = tokens.withColumns(
        {"rule_tokens": array("token"), "index_token": col("token")}
    )
    single_token_rules = singletons.filter(is_confident).select(*rule_columns)
    # Skip tokens that are already rules, since any itemset containing one is redundant.
    candidates = _generate_candidate_rules(
        examples, tokens.filter(~is_confident), min_count, config
    )
    if candidates is None:
        return single_token_rules
    candidate_counts = (
        _match_rules(examples, candidates)
        .groupBy("rule_tokens", "index_token")
        .agg(*counts)
    )
    multi_token_rules = stored(
        candidate_counts.filter(is_frequent & is_confident).select(*rule_columns)
    )
    return stored(
        single_token_rules.unionByName(_drop_redundant_rules(multi_token_rules))
    )


def _match_url_list(pages: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return the key of each matched page and its longest matching `entry` in `url_list`."""
    entries = url_list.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    host_matches = pages.select(
        *_PAGE_KEY_COLUMNS, "path", explode(domains).alias("domain")
    ).join(entries, "domain")
    rule = concat("domain", "prefix")
    longest_match = F.max(
        struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    ).alias("entry")
    return (
        host_matches.filter(startswith("path", "prefix"))
        .groupBy(_PAGE_KEY_COLUMNS)
        .agg(longest_match)
    )


def classify_urls(pages: DataFrame, url_list: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `host`, `path`, `verdict` and matching rules for each row of `pages` (`page_id`, `url`).

    An entry of `url_list` (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts with
    the entry's path. The longest match sets the verdict and is returned in `rule`; ties go to the longer host, then to
    `block`. If no entry matches, the URL is blocked when it matches any of `rules`. The matching rule with the highest
    confidence is returned in `mined_rule`.

    A null URL, or one without `://`, has an empty host and path and is allowed. Rows with a null id are dropped,
    duplicate rows are preserved, and different URLs that share an id are classified independently.
    """
    configure_session(pages.sparkSession)
    url = col("url")
    keyed_pages = pages.filter(isnotnull("page_id")).select(
        "page_id", xxhash64(url).alias("url_hash"), "url"
    )
    url_parts = with_columns_computed_once(
        keyed_pages, host=urls.host(url), path=urls.path(url)
    ).drop("url")
    rule_matches = _match_rules(
        with_columns_computed_once(keyed_pages, tokens=url_tokens(url)).drop("url"),
        rules,
    )
    best_rule = F.max(
        struct("confidence", "support", array_join("rule_tokens", " ").alias("rule"))
    ).alias("mined")
    with_entries = url_parts.join(
        _match_url_list(url_parts, url_list), _PAGE_KEY_COLUMNS, "left"
    )
    return with_entries.join(
        rule_matches.groupBy(_PAGE_KEY_COLUMNS).agg(best_rule),
        _PAGE_KEY_COLUMNS,
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "entry.rule",
        coalesce("entry.verdict", when(isnull("mined"), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        col("mined.rule").alias("mined_rule"),
        col("mined.confidence").alias("mined_confidence"),
    )
