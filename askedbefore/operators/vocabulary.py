"""Term statistics over documents, which are rows with an array column ``terms``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    log,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from askedbefore.execution import materialize, repartition_if_small
from askedbefore.functions.arrays import bag, let, neighbours
from askedbefore.functions.text import inverse_document_frequency, terms
from askedbefore.operators.classes import with_tag_total
from askedbefore.operators.corpus import (
    CLASS_KEY,
    DEFAULT_TAGS,
    filter_tags,
    filter_tag_list,
    collect_tag_lists,
)
from askedbefore.operators.skew import lookup_join, top_k_per_group

# Gives 2**12 HyperLogLog registers, for a relative error of about 1.6% on distinct counts.
HLL_RELATIVE_ERROR = 0.018


def with_terms(
    posts: DataFrame, stop_words: Sequence[str] | None, column: str = "text"
) -> DataFrame:
    """Tokenize the HTML in ``column`` into ``terms`` and drop the source column."""
    return posts.withColumn("terms", terms(col(column), stop_words)).drop(column)


def select_tagged_questions(
    questions: DataFrame, question_tags: DataFrame, tags: Sequence[str] = DEFAULT_TAGS
) -> DataFrame:
    """Return ``(id, text, tag_list)`` for the staged questions that have any of ``tags``."""
    return repartition_if_small(questions.select("id", col("body").alias("text"))).join(
        collect_tag_lists(question_tags, tags), "id"
    )


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Deduplicate incoming questions by ``id``. Records with the same id are assumed to be identical."""
    return questions.dropDuplicates(["id"])


def prepare_questions_for_matching(
    questions: DataFrame, tags: Sequence[str] = DEFAULT_TAGS
) -> DataFrame:
    """Return one ``(id, tag, text)`` row per distinct incoming question and matching tag in ``tags``."""
    projected = questions.select(
        "id",
        filter_tag_list(col("tag_list"), tags).alias("tag_list"),
        col("body").alias("text"),
    )
    deduplicated = deduplicate_questions(projected.filter(size("tag_list") > 0))
    return deduplicated.select("id", explode("tag_list").alias("tag"), "text")


def compute_term_frequencies(documents: DataFrame, *keys: str) -> DataFrame:
    """Return one row per document and distinct ``term``, with its count ``tf``. Requires no shuffle."""
    return documents.select(*keys, inline(bag(col("terms"))).alias("term", "tf"))


def compute_tf_idf(documents: DataFrame) -> DataFrame:
    """Compute TF-IDF per document and term, using raw term counts and the IDF over all ``documents``."""
    num_documents = documents.count()
    term_frequencies = materialize(compute_term_frequencies(documents, "id"))
    doc_frequencies = materialize(
        term_frequencies.groupBy("term").agg(count("*").alias("df"))
    )
    weight = col("tf") * inverse_document_frequency(lit(num_documents), col("df"))
    joined = lookup_join(term_frequencies, doc_frequencies, "term", spread_by="id")
    return joined.select("id", "term", "tf", "df", weight.alias("tf_idf"))


def aggregate_term_counts(documents: DataFrame, *keys: str) -> DataFrame:
    """Compute total ``occurrences`` and document frequency ``df``, grouped by ``keys`` and term."""
    # Concatenate each document's terms with its distinct terms to get both counts from a single explode.
    exploded_terms = posexplode(concat("terms", array_distinct("terms"))).alias(
        "position", "term"
    )
    is_occurrence = col("position") < col("uses")
    return (
        documents.select(*keys, "terms", size("terms").alias("uses"))
        .select(*keys, "uses", exploded_terms)
        .groupBy(*keys, "term")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("df"),
        )
    )


def with_training_idf(term_counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``idf``, given a ``tag`` and the document frequency ``df`` over that tag's training rows."""
    idf = inverse_document_frequency(col("train_rows"), col("df"))
    return (
        with_tag_total(term_counts, classes, "train_rows")
        .withColumn("idf", idf)
        .drop("train_rows")
    )


def build_unit_vectors(
    documents: DataFrame, keys: Sequence[str], idf: DataFrame
) -> DataFrame:
    """Build L2-normalized TF-IDF vectors as ``entries`` of hashed ``term`` and ``weight``, in ascending IDF order.

    Zero vectors are omitted. ``keys`` identify a document and must include ``id`` and ``tag``. ``idf`` has
    ``tag, term, df, idf``.
    """
    idf = materialize(
        idf.filter(col("idf") > 0).select(
            "tag", "term", "idf", col("df").alias("count")
        )
    )
    term_frequencies = compute_term_frequencies(repartition_if_small(documents), *keys)
    weighted = lookup_join(
        term_frequencies,
        idf.drop("count"),
        ["tag", "term"],
        spread_by="id",
        key_counts=idf,
    )
    sorted_terms = sort_array(collect_list(struct("idf", "term", "tf")))
    grouped = weighted.repartition("id").groupBy(*keys).agg(sorted_terms.alias("used"))
    squared_norm = aggregate(
        "used", lit(0.0), lambda acc, entry: acc + (entry["tf"] * entry["idf"]) ** 2
    )
    entries = let(
        sqrt(squared_norm),
        lambda norm: transform(
            "used",
            lambda entry: struct(
                xxhash64(entry["term"]).alias("term"),
                (entry["tf"] * entry["idf"] / norm).alias("weight"),
            ),
        ),
    )
    return grouped.select(*keys, entries.alias("entries"))


def build_top_vocabulary(
    train: DataFrame, classes: DataFrame, vocab_size: int = 500
) -> DataFrame:
    """Return the ``vocab_size`` most frequent training terms per tag, with a zero-based ``term_index``."""
    top_terms = top_k_per_group(
        aggregate_term_counts(train, "tag"),
        ["tag"],
        [desc("occurrences"), "term"],
        vocab_size,
    )
    return with_training_idf(top_terms, classes).select(
        "tag",
        "term",
        (col("place") - 1).alias("term_index"),
        "occurrences",
        "df",
        "idf",
    )


def find_top_terms_per_class(
    train: DataFrame, classes: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms per class, ranked by TF-IDF summed over its training rows."""
    class_term_counts = materialize(aggregate_term_counts(train, *CLASS_KEY))
    tag_idf = with_training_idf(
        class_term_counts.groupBy("tag", "term").agg(F.sum("df").alias("df")), classes
    )
    weighted = lookup_join(
        class_term_counts,
        materialize(tag_idf.drop("df")),
        ["tag", "term"],
        spread_by="answer_id",
    ).select(
        *CLASS_KEY,
        "term",
        "occurrences",
        (col("occurrences") * col("idf")).alias("weight"),
    )
    return top_k_per_group(
        weighted, CLASS_KEY, [F.round("weight", 9).desc(), "term"], k
    )


def find_collocations(documents: DataFrame, min_occurrences: int = 3) -> DataFrame:
    """Return the frequent bigrams for each tag in ``tag_list``, with their pointwise mutual information."""
    bigrams = materialize(
        documents.select(
            "tag_list", inline(bag(neighbours(col("terms")))).alias("phrase", "uses")
        )
        .select(explode("tag_list").alias("tag"), "phrase", "uses")
        .groupBy(
            "tag",
            col("phrase.first").alias("first_term"),
            col("phrase.second").alias("second_term"),
        )
        .agg(F.sum("uses").alias("occurrences"), count("*").alias("question_count"))
    )
    frequent_bigrams = bigrams.filter(col("occurrences") >= min_occurrences)
    tag_totals = bigrams.groupBy("tag").agg(F.sum("occurrences").alias("total"))
    joined = frequent_bigrams.join(broadcast(tag_totals), "tag")
    for term_col, other_col in (
        ("first_term", "second_term"),
        ("second_term", "first_term"),
    ):
        marginals = bigrams.groupBy("tag", term_col).agg(
            F.sum("occurrences").alias(f"{term_col}_total")
        )
        joined = lookup_join(
            joined,
            marginals,
            ["tag", term_col],
            spread_by=other_col,
            keys_like=frequent_bigrams,
            may_broadcast=False,
        )
    lift = (
        col("occurrences")
        * col("total").cast("double")
        / (col("first_term_total") * col("second_term_total").cast("double"))
    )
    return joined.select(*bigrams.columns, log(lift).alias("pmi"))


def approx_vocabulary_size(documents: DataFrame, question_tags: DataFrame) -> DataFrame:
    """Return the question count, term count and HyperLogLog estimate of distinct terms for every tag.

    Terms are aggregated into one small sketch per tag and task. The sketch is fixed-width, so Spark can use hash
    aggregation. With an object-based sketch, a task that sees more than 128 tags would fall back to sort-based
    aggregation and sort all its terms by tag.
    """
    tagged = lookup_join(
        filter_tags(question_tags, keep=None), documents, "id", spread_by="tag"
    )
    return (
        tagged.select("tag", posexplode_outer("terms").alias("position", "term"))
        .groupBy("tag")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("question_count"),
            count("term").alias("term_count"),
            approx_count_distinct("term", HLL_RELATIVE_ERROR).alias("distinct_terms"),
        )
    )


def approx_frequent_terms(documents: DataFrame, support: float = 0.002) -> DataFrame:
    """Estimate the frequent terms for each tag in ``tag_list``, using one fixed-size frequent-items sketch per tag.

    The result includes every term whose relative frequency in a tag is at least ``support``, and none below
    ``support / 2``. The error in each count is less than ``support * total_terms / 4``.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total count.
    max_items_tracked = int(20 / support)
    k = int(2 / support)
    sketches = (
        documents.select("tag_list", explode_outer("terms").alias("term"))
        .select(explode("tag_list").alias("tag"), "term")
        .dropna()
        .groupBy("tag")
        .agg(
            expr(f"approx_top_k(term, {k}, {max_items_tracked})").alias("top"),
            count("*").alias("total_terms"),
        )
    )
    estimates = sketches.select(
        "tag", inline("top").alias("term", "occurrences"), "total_terms"
    )
    return estimates.filter(col("occurrences") >= 0.75 * support * col("total_terms"))
