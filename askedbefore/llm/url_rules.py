"""URL filtering with site rules and association rules mined from labelled URLs. Runs entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from askedbefore.execution import materialize
from askedbefore.llm.tasks import temp_column_name
from askedbefore.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"
ITEMS_PER_PART = 3


@dataclass(frozen=True)
class SiteRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII only. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group_idx: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group_idx
    )


def url_tokens(url: Column | str) -> Column:
    """Extract the distinct words of the host, path and query, prefixed by component, such as ``host:casino``."""

    def extract_tokens(component: str, group_idx: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_idx)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine all ``tokens`` => ``verdict`` association rules with FP-growth from rows of ``url`` and ``blocked``.

    A rule combines up to ``max_tokens`` tokens from anywhere in a URL. It must be correct for at least ``min_count``
    URLs, ``min_support`` of the distinct labelled URLs, and ``min_confidence`` of the URLs it matches. It is pruned if
    removing a token does not lower its confidence. Rows with a null URL or label are ignored, and duplicates count once.

    Returns the rules with ``confidence``, ``support``, and their least frequent token as ``index_token``.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = materialize(examples.withColumn("tokens", url_tokens("url")))
    num_examples = examples.count()
    min_support_count = max(min_count, min_support * num_examples)

    occurrences = examples.select("url", "blocked", explode("tokens").alias("token"))
    frequent_items = materialize(_find_frequent_items(occurrences, min_support_count))
    by_url = lookup_join(occurrences, frequent_items, "token", spread_by="url").groupBy(
        "url", "blocked"
    )
    url_items = materialize(
        by_url.agg(array_sort(collect_set("item")).alias("held")).drop("url")
    )
    match_counts = _count_itemset_matches(
        _mine_frequent_itemsets(url_items, min_support_count, max_tokens), url_items
    ).filter(col("right") >= min_support_count)
    rules = match_counts.select(
        "items",
        "verdict",
        (col("right") / col("fitting")).alias("confidence"),
        (col("right") / max(num_examples, 1)).alias("support"),
    )
    confident_rules = materialize(rules.filter(col("confidence") >= min_confidence))
    return materialize(
        _expand_items_to_tokens(
            _prune_redundant_rules(confident_rules), frequent_items, max_tokens
        )
    )


def _find_frequent_items(occurrences: DataFrame, min_support_count: float) -> DataFrame:
    """Map each frequent ``token`` to an ``item``. Items sort by ascending frequency.

    Tokens that occur in exactly the same URLs, like the words of a long fixed path, share one item. They are
    interchangeable in rules, and combining them never improves a rule.
    """
    token_stats = occurrences.groupBy("token").agg(
        count("*").alias("urls"),
        bit_xor(xxhash64("url", "blocked")).alias("fingerprint"),
    )
    item = format_string("%015d:%x", "urls", "fingerprint")
    return token_stats.filter(col("urls") >= min_support_count).select(
        "token", item.alias("item")
    )


def _build_baskets(url_items: DataFrame, max_tokens: int) -> DataFrame:
    """Build baskets of each URL's items and verdict, so that any ``max_tokens`` of its items share a basket.

    FP-growth enumerates every subset of a frequent basket, so baskets must be small. The items are split into parts,
    and each combination of ``max_tokens`` parts forms a basket. A typical URL has at most that many parts and
    produces a single basket.
    """
    num_parts = greatest(
        ceil(size("held") / ITEMS_PER_PART).cast("int"), lit(max_tokens)
    )
    verdict = when(col("blocked"), BLOCK).otherwise(ALLOW)
    baskets = url_items.select(
        "held", lit(-1).alias("part"), array(verdict).alias("items")
    )
    for remaining_parts in range(max_tokens, 0, -1):
        baskets = baskets.withColumn(
            "part", explode(sequence(col("part") + 1, num_parts - remaining_parts))
        )
        part_items = F.slice("held", col("part") * ITEMS_PER_PART + 1, ITEMS_PER_PART)
        baskets = baskets.withColumn("items", concat("items", part_items))
    return baskets.select("items")


def _mine_frequent_itemsets(
    url_items: DataFrame, min_support_count: float, max_tokens: int
) -> DataFrame:
    """Return itemsets, as sorted ``items``, that occur with one verdict in at least ``min_support_count`` baskets.

    The result is a superset of the itemsets that reach this threshold when counting URLs instead of baskets.
    """
    baskets = materialize(_build_baskets(url_items, max_tokens))
    # Subtract 0.5 from the count to guard against rounding errors.
    model = FPGrowth(
        minSupport=min(1.0, (min_support_count - 0.5) / max(baskets.count(), 1))
    ).fit(baskets)
    verdicts = array(lit(ALLOW), lit(BLOCK))
    itemsets = model.freqItemsets.filter(
        arrays_overlap("items", verdicts) & size("items").between(2, max_tokens + 1)
    )
    return materialize(
        itemsets.select(
            array_sort(array_except("items", verdicts)).alias("items")
        ).distinct()
    )


def _count_itemset_matches(itemsets: DataFrame, url_items: DataFrame) -> DataFrame:
    """Per itemset and ``verdict``, count all matching URLs (``fitting``) and those with that label (``right``)."""
    label_counts = url_items.groupBy("held").agg(
        count_if(~col("blocked")).alias(ALLOW), count_if("blocked").alias(BLOCK)
    )
    inverted_index = itemsets.withColumn("item", get("items", 0))
    return (
        lookup_join(
            label_counts.withColumn("item", explode("held")),
            inverted_index,
            "item",
            spread_by="held",
        )
        .filter(size(array_except("items", "held")) == 0)
        .groupBy("items")
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        .withColumn("fitting", col(ALLOW) + col(BLOCK))
        .unpivot(["items", "fitting"], [ALLOW, BLOCK], "verdict", "right")
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.withColumn(
        "fewer", explode(transform("items", lambda item: array_remove("items", item)))
    )
    general_rules = rules.select(
        col("items").alias("fewer"), "verdict", col("confidence").alias("general")
    )
    redundant_rules = subsets.join(general_rules, ["fewer", "verdict"]).filter(
        col("general") >= col("confidence")
    )
    return rules.join(
        redundant_rules.select("items", "verdict"), ["items", "verdict"], "anti"
    )


def _expand_items_to_tokens(
    rules: DataFrame, frequent_items: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand each rule into one rule per combination of the tokens that its ``items`` represent."""
    token_cols = [f"token_{position}" for position in range(max_tokens)]
    for position, name in enumerate(token_cols):
        tokens = frequent_items.withColumnRenamed("token", name)
        rules = lookup_join(
            rules.withColumn("item", get("items", position)),
            tokens,
            "item",
            "left",
            spread_by="items",
        )
    tokens = array_sort(array_compact(array(*token_cols))).alias("tokens")
    return rules.select(
        tokens,
        "verdict",
        "confidence",
        "support",
        col(token_cols[0]).alias("index_token"),
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to rows with a ``url``.

    The longest match in ``site_rules`` takes precedence, with ties going to a block rule. Otherwise the
    highest-confidence match in ``mined_rules`` applies; ties go to higher support, then to a block rule. Unmatched
    URLs, such as nulls or those without ``://``, are allowed. Returns one row per input row.

    Mined rules form an inverted index keyed by their least frequent token, so a URL is compared only with rules
    indexed under one of its own tokens, and each distinct token set is matched once.
    """
    tokens_col = temp_column_name()
    match_col = temp_column_name()
    tokenized = pages.withColumn(
        tokens_col, array_join(array_sort(url_tokens("url")), " ")
    )
    token_sets = materialize(tokenized.groupBy(tokens_col).count())
    postings = token_sets.select(
        tokens_col, explode(split(tokens_col, " ")).alias("index_token")
    )
    best_matches = (
        lookup_join(postings, mined_rules, "index_token", spread_by=tokens_col)
        .filter(size(array_except("tokens", split(tokens_col, " "))) == 0)
        .groupBy(tokens_col)
        .agg(
            F.max(struct("confidence", "support", "verdict", "tokens")).alias(match_col)
        )
    )
    salt_cols = [name for name in ("url", "page_id") if name in pages.columns]
    matched = lookup_join(
        tokenized,
        best_matches,
        tokens_col,
        "left",
        spread_by=salt_cols,
        key_counts=token_sets,
    )

    site_rule = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(
        site_rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name)
    ):
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        site_rule = when(rule.fits(col("host"), col("path")), rule_struct).otherwise(
            site_rule
        )
    return (
        matched.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumns(
            {
                "rule": site_rule["name"],
                "verdict": coalesce(
                    site_rule["verdict"], col(match_col)["verdict"], lit(ALLOW)
                ),
                "mined_rule": array_join(col(match_col)["tokens"], " "),
                "confidence": col(match_col)["confidence"],
            }
        )
        .drop(tokens_col, match_col)
    )
