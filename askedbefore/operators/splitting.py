"""Split labelled pairs into training and test sets, keeping only classes with enough support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from askedbefore.execution import create_local_df, materialize, repartition_if_small
from askedbefore.functions.labels import (
    binarize_label,
    class_weights,
    shuffle_key,
    training_share,
)
from askedbefore.operators.classes import TOTAL_COLUMNS, compute_class_weights
from askedbefore.operators.corpus import (
    CLASS_KEY,
    DEFAULT_TAGS,
    attach_text,
    build_known_duplicate_edges,
    find_frequent_classes,
)
from askedbefore.operators.skew import lookup_join, with_running_total
from askedbefore.sources.forum import Forum


@dataclass(frozen=True)
class SplitRules:
    """Train/test split settings. A class is eligible if it has more than ``threshold`` training rows."""

    threshold: int = 20
    train_fraction: float = 0.75
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.train_fraction <= 1:
            raise ValueError(
                f"train_fraction must lie in (0, 1], not {self.train_fraction}."
            )
        if self.threshold < 1:
            raise ValueError(
                "threshold must be at least 1, or every answered question would be a class."
            )

    def duplicates_needed(self) -> int:
        """Return the minimum duplicate count for a class with one original to be eligible (27 by default)."""
        if self.threshold == 1:
            return 1
        return int((self.threshold - 1) / Decimal(str(self.train_fraction))) + 2


@dataclass(frozen=True)
class ModelDatasets:
    """The eligible classes and their training and test rows.

    ``classes`` has ``tag, answer_id, label, train_rows, test_rows``. ``rows`` has the columns of the input
    pairs, plus ``label`` and ``split``.
    """

    classes: DataFrame
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The originals and the training duplicates."""
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out duplicates."""
        return self.rows.filter(col("split") == "test")

    def with_rows(self, rows: DataFrame) -> ModelDatasets:
        """Return a copy with the same classes and the given ``rows``."""
        return replace(self, rows=rows)

    def stored(self) -> ModelDatasets:
        """Return a copy with ``rows`` materialized, to avoid recomputing them on repeated reads."""
        return self.with_rows(materialize(self.rows))


def with_shuffled_position(
    df: DataFrame,
    strata: Sequence[str] = CLASS_KEY,
    seed: int = 42,
    size_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the row's zero-based index in a deterministic shuffle of its stratum.

    The first three hex digits of the shuffle key spread each stratum, however large, evenly over 4,096 buckets.
    """
    sort_key = shuffle_key(col("id"), seed)
    numbered = with_running_total(
        df,
        "position",
        lit(1),
        strata,
        substring(sort_key, 1, 3),
        [sort_key, "id"],
        size_like,
    )
    return numbered.withColumn("position", col("position") - 1)


def with_stratified_rank(
    df: DataFrame, strata: Sequence[str] = CLASS_KEY, seed: int = 42
) -> DataFrame:
    """Add ``position``, ``stratum_size`` and ``split_rank``, the row's percent rank in its shuffled stratum."""
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_size"))
    numbered = with_shuffled_position(
        lookup_join(df, stratum_sizes, strata, spread_by="id"),
        strata,
        seed,
        size_like=df,
    )
    return numbered.withColumn(
        "split_rank", col("position") / greatest(col("stratum_size") - 1, lit(1))
    )


def stratified_split(
    df: DataFrame, strata: Sequence[str] = CLASS_KEY, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Add ``split_rank`` and ``split``: 'train' where that rank is below the training fraction, else 'test'."""
    ranked = with_stratified_rank(df, strata, rules.seed)
    return ranked.select(
        *df.columns,
        "split_rank",
        _assign_split(col("stratum_size"), rules).alias("split"),
    )


def _assign_split(stratum_size: Column, rules: SplitRules) -> Column:
    is_train = col("position") < training_share(stratum_size, rules.train_fraction)
    return when(is_train, "train").otherwise("test")


def with_class_support(
    class_sizes: DataFrame, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Add ``train_rows``, ``test_rows`` and ``kept`` to classes with a ``duplicates`` count.

    The counts depend only on class size, so they are computed without running the split. Each class is assumed
    to have one original unless ``class_sizes`` has an ``originals`` column.
    """
    num_originals = col("originals") if "originals" in class_sizes.columns else lit(1)
    train_duplicates = training_share(col("duplicates"), rules.train_fraction)
    support = class_sizes.withColumns(
        {
            "train_rows": train_duplicates + num_originals,
            "test_rows": col("duplicates") - train_duplicates,
        }
    )
    return support.withColumn("kept", col("train_rows") > rules.threshold)


def index_labels(classes: DataFrame, size_like: DataFrame | None = None) -> DataFrame:
    """Add a zero-based ``label`` per tag, ordered by ``train_rows`` descending, then by answer id as a string."""
    answer_id_str = col("answer_id").cast("string")
    bucket = struct(
        (-col("train_rows")).alias("size"),
        substring(answer_id_str, 1, 2).alias("digits"),
    )
    numbered = with_running_total(
        classes, "label", lit(1), ["tag"], bucket, [answer_id_str], size_like
    )
    return numbered.withColumn("label", (col("label") - 1).cast("int"))


def select_eligible_classes(
    class_sizes: DataFrame,
    rules: SplitRules = SplitRules(),
    size_like: DataFrame | None = None,
) -> DataFrame:
    """Return the classes above the threshold, with their support and labels."""
    return materialize(
        index_labels(
            with_class_support(class_sizes, rules).filter("kept").drop("kept"),
            size_like,
        )
    )


def filter_pairs_by_class(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the pairs that belong to ``classes``, joined with the class columns."""
    return lookup_join(pairs, classes, CLASS_KEY, spread_by="id")


def add_training_originals(
    split_duplicates: DataFrame, originals: DataFrame
) -> DataFrame:
    """Assign all originals to the training set and union them with the split duplicates by column name.

    No question is both the original and a duplicate of the same class, so no deduplication is needed.
    """
    return split_duplicates.unionByName(originals.withColumn("split", lit("train")))


def build_model_datasets(
    pairs: DataFrame, rules: SplitRules = SplitRules()
) -> ModelDatasets:
    """Split stored original and duplicate pairs. Small classes are dropped first to avoid shuffling their rows."""
    is_original = col("kind") == "original"
    class_sizes = pairs.groupBy(*CLASS_KEY).agg(
        count_if(is_original).alias("originals"),
        count_if(~is_original).alias("duplicates"),
    )
    classes = select_eligible_classes(class_sizes, rules, size_like=pairs)
    eligible_pairs = filter_pairs_by_class(
        pairs, classes.select(*CLASS_KEY, "label", "duplicates")
    )
    return _split_train_test(
        classes,
        eligible_pairs.filter(is_original),
        eligible_pairs.filter(~is_original),
        rules,
        size_like=pairs,
    )


def split_by_time(
    pairs: DataFrame, cutoff: Column, threshold: int = SplitRules.threshold
) -> ModelDatasets:
    """Assign pairs dated before ``cutoff`` to the training set, and duplicates on or after it to the test set.

    Only classes above the threshold as of the cutoff are kept. Pairs with a null date are dropped.
    """
    is_test_period = col("date") >= cutoff
    split_col = when(~is_test_period, "train").when(
        is_test_period & (col("kind") == "duplicate"), "test"
    )
    split_pairs = pairs.withColumn("split", split_col).dropna(subset="split")
    support = split_pairs.groupBy(*CLASS_KEY).agg(
        count_if(~is_test_period).alias("train_rows"),
        count_if(is_test_period).alias("test_rows"),
    )
    classes = materialize(
        index_labels(support.filter(col("train_rows") > threshold), size_like=pairs)
    )
    return ModelDatasets(
        classes, filter_pairs_by_class(split_pairs, classes.select(*CLASS_KEY, "label"))
    )


def select_forum_classes(
    forum: Forum, tags: Sequence[str] = DEFAULT_TAGS, rules: SplitRules = SplitRules()
) -> DataFrame:
    """Run :func:`select_eligible_classes` on class sizes computed directly from the forum tables."""
    edges = build_known_duplicate_edges(forum)
    return select_eligible_classes(
        find_frequent_classes(forum, edges, tags, rules.duplicates_needed()),
        rules,
        size_like=edges,
    )


def build_forum_id_datasets(
    forum: Forum, tags: Sequence[str] = DEFAULT_TAGS, rules: SplitRules = SplitRules()
) -> ModelDatasets:
    """Return the same result as :func:`build_model_datasets` on the forum's corpus, without ``date`` and ``text``.

    This avoids building the full corpus, most of which would be discarded.
    """
    edges = materialize(build_known_duplicate_edges(forum))
    classes = select_eligible_classes(
        find_frequent_classes(forum, edges, tags, rules.duplicates_needed()),
        rules,
        size_like=edges,
    )
    labels = classes.select("original_id", *CLASS_KEY, "label", "duplicates")
    originals = labels.withColumnRenamed("original_id", "id").withColumn(
        "kind", lit("original")
    )
    duplicates = lookup_join(edges, labels, "original_id", spread_by="id").drop(
        "original_id"
    )
    return _split_train_test(
        classes,
        originals,
        duplicates.withColumn("kind", lit("duplicate")),
        rules,
        size_like=edges,
    )


def build_forum_model_datasets(
    forum: Forum, tags: Sequence[str] = DEFAULT_TAGS, rules: SplitRules = SplitRules()
) -> ModelDatasets:
    """Run :func:`build_forum_id_datasets`, then join each row's ``date`` and ``text`` after the split."""
    datasets = build_forum_id_datasets(forum, tags, rules).stored()
    return datasets.with_rows(
        repartition_if_small(
            attach_text(datasets.rows, forum.questions), size_like=forum.questions
        )
    )


def _split_train_test(
    classes: DataFrame,
    originals: DataFrame,
    duplicates: DataFrame,
    rules: SplitRules,
    size_like: DataFrame,
) -> ModelDatasets:
    """Split the duplicates and add the originals. Both inputs need the class's ``label`` and ``duplicates`` count."""
    numbered = with_shuffled_position(duplicates, CLASS_KEY, rules.seed, size_like)
    split_duplicates = numbered.withColumn(
        "split", _assign_split(col("duplicates"), rules)
    ).drop("position")
    rows = add_training_originals(split_duplicates, originals).drop("duplicates")
    return ModelDatasets(
        classes.select(*CLASS_KEY, "label", "train_rows", "test_rows"), rows
    )


def with_weighted_binary_labels(
    datasets: ModelDatasets, target_label: int = 0
) -> DataFrame:
    """Add one-vs-rest columns ``target_answer_id, binary_label, weight`` for class ``target_label`` of each tag."""
    target_classes = (
        compute_class_weights(datasets.classes)
        .filter(col("label") == target_label)
        .select(
            "tag", col("answer_id").alias("target_answer_id"), "positives", "train_rows"
        )
    )
    binary_label = binarize_label(col("label"), target_label)
    weight = class_weights(binary_label, col("positives"), col("train_rows"))
    return (
        datasets.rows.join(broadcast(target_classes), "tag")
        .withColumns({"binary_label": binary_label, "weight": weight})
        .drop("positives", "train_rows")
    )


def sweep_thresholds(
    support: DataFrame, thresholds: Sequence[int], tags: Sequence[str] = DEFAULT_TAGS
) -> DataFrame:
    """Count the classes and rows retained per tag and threshold, given the output of :func:`with_class_support`."""
    is_eligible = (col("train_rows") > col("threshold")).cast("int")
    totals = (
        support.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("tag", "threshold")
        .agg(
            F.sum(is_eligible).alias("num_classes"),
            F.sum(is_eligible * col("train_rows")).alias("train_rows"),
            F.sum(is_eligible * col("test_rows")).alias("test_rows"),
            try_divide(
                F.sum(is_eligible * col("duplicates")), F.sum("duplicates")
            ).alias("duplicate_share"),
        )
    )
    combinations = [(tag, threshold) for tag in tags for threshold in thresholds]
    grid = create_local_df(
        support.sparkSession, combinations, "tag string, threshold int"
    )
    return grid.join(totals, ["tag", "threshold"], "left").fillna(0, TOTAL_COLUMNS)


def find_ambiguous_questions(df: DataFrame) -> DataFrame:
    """Find questions in multiple eligible classes of a tag, flagging those in both the training and test sets."""
    return (
        df.groupBy("tag", "id")
        .agg(
            sort_array(collect_list("answer_id")).alias("answer_ids"),
            count_if(col("split") == "train").alias("train_rows"),
            count_if(col("split") == "test").alias("test_rows"),
        )
        .filter(size("answer_ids") > 1)
        .withColumn("on_both_sides", (col("train_rows") > 0) & (col("test_rows") > 0))
    )
