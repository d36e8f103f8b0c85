"""Filter URLs with a manual allow/block list and association rules, using only DataFrame functions.

FP-growth finds frequent token itemsets in URLs labelled as bad. Those that are also rare in good
URLs become rules (Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining",
1998). URLs too long for FP-growth use an Apriori-style level-wise search. Matching uses an
inverted index from tokens to rules, so a URL is compared only against rules that share a token
with it.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    format_string,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from spinledger.llm.frames import replicate_rows
from spinledger.session import materialize, shuffle_partitions

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_RULES = 200_000


class ListedRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_length`` tokens. It must match at least ``min_count`` bad URLs and a
    ``min_support`` fraction of them, and at least ``min_confidence`` of its matches must be bad.
    FP-growth enumerates every subset of a frequent itemset, so bad URLs with more than
    ``basket_size`` frequent tokens use a level-wise search. That limit doesn't affect the results.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.8
    max_length: int = 3
    basket_size: int = 10


def _extract_url_part(url: Column, group_index: int) -> Column:
    pattern = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    return regexp_extract(coalesce(url, lit("")), pattern, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'; empty if no '://'."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to '?' or '#'; empty if there is no '://'."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return distinct alphanumeric tokens prefixed with their URL component, e.g. 'host:casino'."""
    delimiter_pattern = r"^[^\p{L}\p{N}]*|[^\p{L}\p{N}]+"
    tagged_parts = [
        regexp_replace(
            lower(_extract_url_part(url, group_index)),
            delimiter_pattern,
            f" {component}:",
        )
        for group_index, component in enumerate(("host", "path", "query"), 1)
    ]
    return array_distinct(regexp_extract_all(concat(*tagged_parts), lit(r"\w+:\S+"), 0))


def match_listed_rule(url: Column, listed_rules: Sequence[ListedRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. List order breaks ties."""
    host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine rules (``tokens``, ``support``, ``confidence``) from all (``url``, ``bad``) rows.

    Rows with a null label are ignored, and duplicate rows each count. A rule is pruned if a
    shorter one subsumes it. Returns no rules if there are no bad URLs.
    """
    is_bad = col("bad").cast("boolean")
    urls = materialize(
        labelled_urls.where(is_bad.isNotNull())
        .groupBy("url")
        .agg(count_if(is_bad).alias("n_bad"), count("*").alias("n_all"))
    )
    n_bad = urls.select(F.sum("n_bad")).first()[0] or 1
    min_count = max(config.min_support * n_bad, config.min_count)

    confidence = F.sum("n_bad") / F.sum("n_all")
    rules = materialize(
        _join_matching_rules(
            urls, tokenize_url(col("url")), _candidates(urls, min_count, config)
        )
        .groupBy(col("match.tokens").alias("tokens"))
        .agg(F.sum("n_bad").alias("n_bad"), confidence.alias("confidence"))
        .where(
            (col("n_bad") >= min_count) & (col("confidence") >= config.min_confidence)
        )
        .select("tokens", (col("n_bad") / n_bad).alias("support"), "confidence")
    )
    redundant = _join_matching_rules(rules, col("tokens"), rules).where(
        "size(match.tokens) < size(tokens)"
    )
    return materialize(rules.join(redundant.select("tokens"), "tokens", "left_anti"))


def _candidates(urls: DataFrame, min_count: float, config: MiningConfig) -> DataFrame:
    """Generate candidate ``tokens`` itemsets, a superset of the rules, each sorted rarest first.

    A frequent itemset absent from all long baskets has its full support in the short ones, where
    FP-growth finds it. The rest occur in a long basket and are counted over all URLs as they grow.
    """
    occurrences = urls.select("*", explode(tokenize_url(col("url"))).alias("token"))
    frequent_tokens = materialize(
        occurrences.groupBy("token")
        .agg(F.sum("n_bad").alias("in_bad"), F.sum("n_all").alias("in_all"))
        .where(col("in_bad") >= min_count)
    )
    # Prefix each token with its count so that sorting an itemset puts the rarest token first.
    item = format_string("%019d %s", "in_all", "token")
    tokens = transform(sort_array("items"), lambda item: substring_index(item, " ", -1))
    items_by_url = materialize(
        occurrences.where("n_bad > 0")
        .join(_broadcast_if_small(frequent_tokens), "token")
        .groupBy("url", "n_bad")
        .agg(collect_list(item).alias("items"))
    )
    is_short = F.size("items") <= config.basket_size
    short_baskets = materialize(
        replicate_rows(items_by_url.where(is_short), "n_bad", by="url").select("items")
    )
    itemsets = short_baskets
    if (n_baskets := short_baskets.count()) and n_baskets >= min_count:
        n_partitions = shuffle_partitions(urls.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 1e-6) / n_baskets, numPartitions=n_partitions
        )
        itemsets = fp_growth.fit(short_baskets).freqItemsets
    candidates = itemsets.where(F.size("items") <= config.max_length).select(
        tokens.alias("tokens")
    )

    long_baskets = materialize(
        items_by_url.where(~is_short).select(tokens.alias("basket")).distinct()
    )
    if not long_baskets.isEmpty():
        singletons = frequent_tokens.select(
            array("token").alias("tokens"), "in_bad", "in_all"
        )
        candidates = candidates.union(
            _mine_frequent_itemsets(urls, long_baskets, singletons, min_count, config)
        ).distinct()
    return materialize(candidates)


def _mine_frequent_itemsets(
    urls: DataFrame,
    baskets: DataFrame,
    singletons: DataFrame,
    min_count: float,
    config: MiningConfig,
) -> DataFrame:
    """Return ``singletons`` plus all larger candidate ``tokens`` itemsets found in a ``basket``.

    Each level extends itemsets by one token. An itemset is not extended if it is infrequent, is
    already a rule, or matches the same URLs as a smaller subset, since no minimal rule contains it.
    """
    level = singletons
    candidates = singletons.select("tokens")
    last_position = array_position("basket", element_at("match.tokens", -1)).cast("int")
    remaining_tokens = F.slice("basket", last_position + 1, F.size("basket"))
    for size in range(2, config.max_length + 1):
        extendable = level.where(col("in_bad") / col("in_all") < config.min_confidence)
        itemsets = (
            _join_matching_rules(baskets, col("basket"), extendable)
            .select(
                "match.tokens", "match.in_all", explode(remaining_tokens).alias("token")
            )
            .selectExpr(
                "array_append(tokens, token) AS tokens", "in_all AS in_rarest_part"
            )
            .distinct()
        )
        subset_counts = _broadcast_if_small(
            extendable.select(col("tokens").alias("part"), "in_all")
        )
        for index in range(size - 1):
            subset = array_remove("tokens", col("tokens")[index])
            rarest_count = least("in_rarest_part", "in_all").alias("in_rarest_part")
            itemsets = (
                itemsets.withColumn("part", subset)
                .join(subset_counts, "part")
                .select("tokens", rarest_count)
            )
        level = materialize(itemsets)
        if size < config.max_length:
            level = materialize(
                _join_matching_rules(urls, tokenize_url(col("url")), level)
                .groupBy("match.tokens", "match.in_rarest_part")
                .agg(F.sum("n_bad").alias("in_bad"), F.sum("n_all").alias("in_all"))
                .where(
                    (col("in_bad") >= min_count)
                    & (col("in_all") < col("in_rarest_part"))
                )
            )
        candidates = candidates.union(level.select("tokens"))
    return candidates


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if df.count() <= MAX_BROADCAST_RULES else df


def _join_matching_rules(
    df: DataFrame, tokens: Column, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rules whose tokens all appear in the row, as ``match``. Rules are indexed by first token."""
    index = rules.select(col("tokens")[0].alias("listed"), struct("*").alias("match"))
    probes = df.withColumn("own", tokens).withColumn("probe", explode_outer("own"))
    has_all_tokens = F.size(array_except("match.tokens", "own")) == 0
    return probes.join(
        _broadcast_if_small(index),
        (col("probe") == col("listed")) & has_all_tokens,
        how,
    )


def classify_pages(
    pages: DataFrame, listed_rules: Sequence[ListedRule], learned_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    The longest matching listed ``rule`` takes precedence. Otherwise, a page is blocked if a learned
    rule matches. Either way, ``learned_rule`` and ``confidence`` report the highest-confidence
    learned match. Null or malformed URLs get an empty host and path and are allowed. Duplicate rows
    and null IDs are preserved, empty input returns no rows, and other columns are ignored.
    """
    rule_name = array_join(sort_array("match.tokens"), " & ").alias("learned_rule")
    learned_match = when(
        col("match").isNotNull(), struct("match.confidence", rule_name)
    )
    learned_verdict = when(col("best").isNull(), ALLOW).otherwise(BLOCK)
    page_counts = pages.groupBy("page_id", "url").count()
    return (
        _join_matching_rules(
            page_counts, tokenize_url(col("url")), learned_rules, "left"
        )
        .groupBy("page_id", "url", "count")
        .agg(F.max(learned_match).alias("best"))
        .withColumn("repeat", explode(sequence(lit(1), "count")))
        .withColumn("longest", match_listed_rule(col("url"), listed_rules))
        .select(
            "page_id",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
            col("longest.name").alias("rule"),
            coalesce("longest.verdict", learned_verdict).alias("verdict"),
            "best.learned_rule",
            "best.confidence",
        )
    )
