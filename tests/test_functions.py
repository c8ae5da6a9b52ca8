"""Tests for column expressions against hand-computed results and Python reference implementations."""

import hashlib
import re
import time
from collections import Counter
from datetime import datetime
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit

from askedbefore.execution import create_local_df
from askedbefore.functions import arrays, labels, parsing, ranking, syntax, text
from askedbefore.models.kernels import top_k_columns
from askedbefore.operators.ranking import rank_answers, with_sparse_true_rank
from tests.helpers import evaluate_expression, rows

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)
MARKUP_FRAGMENTS = [
    "<pre>",
    "</PRE>",
    "<a ",
    "<A>",
    "</a>",
    "<article>",
    "<",
    ">",
    "HTTP://",
    "h",
    "É",
    "x",
    " ",
    "\r\n",
    "\x0b",
    "\xa0",
]
bodies = st.lists(
    st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join),
    min_size=20,
    max_size=40,
)
score_lists = st.lists(
    st.lists(st.sampled_from([0.0, 0.2, 0.5, 1.0]), min_size=1, max_size=8),
    min_size=5,
    max_size=20,
)


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid_values = [
        None,
        "",
        "2019-02-30 10:15:00",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid_values += [
        "2020-1-1 00:00:00",
        " 2020-01-01 00:00:00",
        "2020-01-01 00:00:00\n",
        "2020-01-01T00:00:00Z",
        "2020-01-01",
    ]
    parsed = evaluate_expression(
        spark, parsing.parse_timestamp, ["2020-02-29 23:59:59", *invalid_values]
    )
    assert parsed == [datetime(2020, 2, 29, 23, 59, 59)] + [None] * len(invalid_values)


@pytest.mark.parametrize(
    "form, written, microsecond",
    [
        (parsing.CSV_TIMESTAMP_PATTERN, "2020-03-08T02:30:00Z", 0),
        (parsing.XML_TIMESTAMP_PATTERN, "2020-03-08T02:30:00.250", 250_000),
        (parsing.DATABASE_TIMESTAMP_PATTERN, "2020-03-08 02:30:00.0", 0),
        (parsing.DATABASE_TIMESTAMP_PATTERN, "2020-03-08 02:30:00+00:00", 0),
    ],
)
def test_source_timestamps_are_parsed_as_utc(spark, form, written, microsecond):
    parsed = evaluate_expression(
        spark, lambda value: parsing.parse_timestamp(value, form), [written]
    )
    assert parsed == [datetime(2020, 3, 8, 2, 30, 0, microsecond)]


def test_standard_timestamp_formats_take_precedence_over_custom_pattern(spark):
    expected_by_input = {
        "2019-03-07 08:05:00": datetime(2019, 3, 7, 8, 5),
        "2019-03-07T08:05:00+05:30": datetime(2019, 3, 7, 2, 35),
        "2019-03-07T23:05:00.25-02:00": datetime(2019, 3, 8, 1, 5, 0, 250_000),
        "2019-03-07T08:05:00.250Z": datetime(2019, 3, 7, 8, 5, 0, 250_000),
        "2019-03-07": datetime(2019, 3, 7),
        "20190307": datetime(2019, 3, 7),
        "03/04/2019 08:05": datetime(2019, 3, 4, 8, 5),
        "17/03/2019 08:05": datetime(2019, 3, 17, 8, 5),
        "7 Mar 2019 08:05:00": datetime(2019, 3, 7, 8, 5),
        **dict.fromkeys(
            [
                None,
                "",
                "oops",
                " 20190307",
                "20190230",
                "2019",
                "30/02/2019 08:05",
                "0000-00-00 00:00:00",
            ]
        ),
    }
    parsed = evaluate_expression(
        spark,
        lambda value: parsing.parse_timestamp(value, "any", "dd/MM/yyyy HH:mm"),
        expected_by_input,
    )
    assert parsed == list(expected_by_input.values())
    parsed_with_offset = evaluate_expression(
        spark,
        lambda value: parsing.parse_timestamp(value, pattern="d.M.y H'h'X"),
        ["7.3.2019 8h+02"],
    )
    assert parsed_with_offset == [datetime(2019, 3, 7, 6)]


def test_parse_integer_returns_null_for_malformed_or_out_of_range_values(spark):
    values = [
        "007",
        "-2147483648",
        "2147483648",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "12x",
        "-",
        "٣",
        None,
    ]
    assert (
        evaluate_expression(
            spark, lambda value: parsing.parse_integer(value, "int"), values
        )
        == [7, -(2**31)] + [None] * 9
    )


@pytest.mark.parametrize(
    "body, stripped, cleaned",
    [
        ("<p>a</p><p>b</p>", "ab", "a b"),
        ("a<pre><code>x</code></pre>b", "ab", "a b"),
        ("a <pre><code>x\ny</code></pre>", "a x\ny", "a"),
        ("a <pre><code>x y</code></pre>", "a x y", "a"),
        ('see <a href="u">docs</a>', "see docs", "see"),
        ('<article>a <a href="u">b</a></article>', "a b", "a"),
        ("at https://example.com/p now", "at https://example.com/p now", "at now"),
        ("a &lt;\xa0b <PRE>unclosed", "a &lt;\xa0b unclosed", "a &lt;\xa0b unclosed"),
        ("<br>", "", ""),
        (None, None, None),
    ],
)
def test_strip_markup_and_clean_text(spark, body, stripped, cleaned):
    assert evaluate_expression(spark, text.strip_markup, [body]) == [stripped]
    assert evaluate_expression(spark, text.clean_text, [body]) == [cleaned]


@hypothesis_settings
@given(bodies)
def test_cleaning_and_tokenization_match_reference_regex(spark, examples):
    reference_regex = re.compile(
        r"<pre\b[^>]*>.*?</pre>|<a\b[^>]*>.*?</a>|<[^>]+>|https?://[^\s<]+",
        re.I | re.S | re.A,
    )
    token_lists = [
        re.findall(r"\S+", reference_regex.sub(" ", body), re.A) for body in examples
    ]
    assert evaluate_expression(spark, text.clean_text, examples) == [
        " ".join(tokens) for tokens in token_lists
    ]
    assert evaluate_expression(spark, text.prose_tokens, examples) == [
        [token.lower() for token in tokens] for tokens in token_lists
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(MARKUP_FRAGMENTS + ["<pre><code>", "</code></pre>"] * 2)
        ),
        min_size=40,
    )
)
def test_unclosed_tag_guard_preserves_results(spark, examples):
    def run_cleaners():
        results = evaluate_expression(
            spark,
            lambda body: array(text.clean_text(body), text.strip_markup(body)),
            html_bodies,
        )
        return list(zip(html_bodies, results))

    html_bodies = list(map("".join, examples))
    with mock.patch.object(text, "MAX_UNGUARDED_BYTES", -1):
        guarded_results = run_cleaners()
    assert guarded_results == run_cleaners()


@pytest.mark.parametrize("clean", [text.clean_text, text.strip_markup])
def test_unclosed_tags_take_linear_time(spark, clean):
    opening_tags = ["<a>", "<a ", "<pre>", "<", "<pre><code>", "<a></pre>"]
    pathological_inputs = [
        f"<a>x</a></code></pre>{opening_tag * (120_000 // len(opening_tag))}"
        for opening_tag in opening_tags
    ]
    evaluate_expression(spark, clean, ["warm up"])
    start_time = time.perf_counter()
    assert len(evaluate_expression(spark, clean, pathological_inputs)[3]) >= 120_000
    assert time.perf_counter() - start_time < len(pathological_inputs)


def test_long_body_is_not_truncated(spark):
    body = "<p>word</p> " * 50_000 + "<pre>" + "code\n" * 50_000 + "</pre> last"
    term_counts = evaluate_expression(
        spark, lambda value: arrays.bag(text.terms(value, [])).cast("string"), [body]
    )
    assert term_counts == ["[{last, 1}, {word, 50000}]"]


def test_tokenize_keeps_punctuation_and_optionally_empty_tokens(spark):
    sentence = " The  Cat,\nsat.  "
    assert evaluate_expression(spark, text.tokenize, [sentence, None]) == [
        ["the", "cat,", "sat."],
        [],
    ]
    texts_df = create_local_df(spark, [(sentence,), (" \t",), ("a",)], "text string")
    tokenized_df = (
        Tokenizer(inputCol="text", outputCol="mllib")
        .transform(texts_df)
        .withColumn("ours", text.tokenize(col("text"), True))
    )
    assert (
        rows(tokenized_df, "ours")
        == rows(tokenized_df, "mllib")
        == [([],), (["", "the", "", "cat,", "sat."],), (["a"],)]
    )


def test_lower_case_ignores_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert evaluate_expression(spark, text.lower_case, ["LIST É ΟΔΟΣ"]) == [
            "list é οδος"
        ]
    finally:
        locale.setDefault(original_locale)


def test_stop_words_match_whole_tokens_case_insensitively(spark):
    body = "The list, the, THE List is"
    assert evaluate_expression(
        spark, lambda value: text.terms(value, ["tHe"]), [body]
    ) == [["list,", "the,", "list", "is"]]
    assert evaluate_expression(spark, text.terms, [body, None]) == [
        ["list,", "the,", "list"],
        [],
    ]


@hypothesis_settings
@given(
    st.lists(st.lists(st.sampled_from("abcé"), max_size=12), min_size=5, max_size=20)
)
def test_element_counts_and_adjacent_pairs(spark, examples):
    bags = evaluate_expression(spark, arrays.bag, examples, "array<string>")
    pair_lists = evaluate_expression(
        spark, arrays.neighbours, examples, "array<string>"
    )
    assert [[tuple(entry.values()) for entry in bag] for bag in bags] == [
        sorted(Counter(tokens).items()) for tokens in examples
    ]
    assert [[tuple(pair.values()) for pair in pairs] for pairs in pair_lists] == [
        list(zip(tokens, tokens[1:])) for tokens in examples
    ]


def test_training_share_and_shuffle_key(spark):
    assert evaluate_expression(
        spark, labels.training_share, [0, 1, 2, 4, 5, 26, 27, 100], "bigint"
    ) == [0, 1, 1, 3, 3, 19, 20, 75]
    assert evaluate_expression(
        spark, lambda size: labels.training_share(size, 0.07), [101], "bigint"
    ) == [7]
    assert evaluate_expression(spark, labels.shuffle_key, [-5], "bigint") == [
        hashlib.md5(b"42:-5").hexdigest()
    ]


def test_binary_label_class_weights(spark):
    def compute_weight(label):
        return labels.class_weights(labels.binarize_label(label, 3), lit(2), lit(10))

    assert evaluate_expression(spark, compute_weight, [3, 4], "int") == [0.8, 0.2]


def test_positive_probability(spark):
    assert evaluate_expression(
        spark,
        lambda probabilities: ranking.positive_probability(
            array_to_vector(probabilities)
        ),
        [[0.3, 0.7]],
        "array<double>",
    ) == [0.7]


@hypothesis_settings
@given(score_lists)
def test_rankings_match_stable_sort(spark, examples):
    cases = [
        (n, scores, label)
        for n, scores in enumerate(examples)
        for label in range(len(scores))
    ]
    scores, label = col("scores"), col("label")
    result_df = create_local_df(
        spark, cases, "n int, scores array<double>, label int"
    ).select(
        "n",
        "label",
        ranking.true_class_rank(scores, label).alias("rank"),
        ranking.top_label(scores).alias("top"),
    )
    expected = []
    for n, values, true_label in cases:
        ranked_labels = sorted(range(len(values)), key=lambda i: -values[i])
        expected.append(
            (n, true_label, ranked_labels.index(true_label) + 1, ranked_labels[0])
        )
        assert top_k_columns(np.array([values]), 3).tolist() == [ranked_labels[:3]]
    assert rows(result_df) == expected


def test_sparse_score_rankings_match_stable_sort(spark):
    rng = np.random.default_rng(0)
    dense_scores = [
        rng.choice([0.0, 0.0, 0.2, 1.0], 1 + n % 8).tolist() for n in range(80)
    ]
    cases = [
        (str(n), true_label, values)
        for n, values in enumerate(dense_scores)
        for true_label in range(len(values))
    ]
    classes = [
        (tag, 100 + true_label, true_label, 0, 0) for tag, true_label, _ in cases
    ]
    sparse_scores = [
        (id_, *entry)
        for id_, (*_, values) in enumerate(cases)
        for entry in enumerate(values)
        if entry[1]
    ]
    inputs = (
        create_local_df(
            spark,
            [(id_, *case[:2]) for id_, case in enumerate(cases)],
            "id int, tag string, label int",
        ),
        create_local_df(spark, sparse_scores, "id int, class_label int, score double"),
        ["id"],
        create_local_df(
            spark,
            classes,
            "tag string, answer_id int, label int, train_rows int, test_rows int",
        ),
    )
    expected_ranks, expected_top_k = [], []
    for id_, (_, true_label, values) in enumerate(cases):
        ranked_labels = sorted(range(len(values)), key=lambda i: -values[i])
        expected_ranks.append(
            (
                id_,
                values[true_label],
                ranked_labels.index(true_label) + 1,
                values.count(values[true_label]) - 1,
            )
        )
        expected_top_k += [
            (id_, rank, 100 + label, values[label])
            for rank, label in enumerate(ranked_labels[:3], 1)
        ]
    assert (
        rows(
            with_sparse_true_rank(*inputs),
            "id",
            "true_score",
            "true_rank",
            "tied_classes",
        )
        == expected_ranks
    )
    assert (
        rows(rank_answers(*inputs, k=3), "id", "answer_rank", "answer_id", "score")
        == expected_top_k
    )


def test_absent_classes_score_zero(spark):
    entries = [
        [{"label": 3, "score": 0.3}, {"label": 1, "score": 0.1}],
        [],
        [{"label": 0, "score": 1.0}, {"label": 4, "score": 0.4}],
    ]
    dense_scores = evaluate_expression(
        spark,
        lambda value: ranking.assemble_scores(value, lit(5)),
        entries,
        "array<struct<label int, score double>>",
    )
    assert dense_scores == [[0, 0.1, 0, 0.3, 0], [0] * 5, [1, 0, 0, 0, 0.4]]


def test_parts_of_speech_and_sentence_features(spark):
    pos_tags = evaluate_expression(
        spark, syntax.parts_of_speech, ["Why is my_list sorted badly? It has 42 items"]
    )
    assert pos_tags == [
        [
            "WH",
            "AUXILIARY",
            "IDENTIFIER",
            "VERB",
            "ADVERB",
            "END",
            "PRONOUN",
            "AUXILIARY",
            "NUMBER",
            "NOUN",
        ]
    ]
    tokens, null_body_tokens = evaluate_expression(
        spark,
        syntax.syntax_tokens,
        ["<p>Why? It fails. Help</p><pre>x = 1</pre>", None],
    )
    assert {"WH END", "sentences=2", "questions=1", "code_blocks=1", "links=0"} <= set(
        tokens
    )
    assert all(token.endswith("=0") for token in null_body_tokens)
