"""DuckDB common table expressions and SQL helpers shared by the reference queries."""

from __future__ import annotations

LANGUAGES = "('python', 'java', 'javascript')"


def parse_timestamp_sql(expr: str, pattern: str, timestamp_format: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp; null if it is invalid or does not fully match ``pattern``."""
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '{timestamp_format}') END)"


def parse_staged_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a staged date string as a timestamp."""
    return parse_timestamp_sql(
        expr, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
    )


def clean_text_sql(body: str) -> str:
    """Return SQL that strips code blocks, links and HTML tags from a post body and normalizes whitespace."""
    markup_pattern = (
        r"(?is)<pre\b[^>]*>.*?</pre>|<a\b[^>]*>.*?</a>|<[^>]+>|https?://[^ \t-\r<]+"
    )
    return rf"trim(regexp_replace(regexp_replace({body}, '{markup_pattern}', ' ', 'g'), '[ \t-\r]+', ' ', 'g'), ' ')"


def tokenize_sql(body: str) -> str:
    """Return SQL that cleans a post body and splits it into lowercase tokens."""
    cleaned_text = clean_text_sql(f"coalesce({body}, '')")
    return f"list_filter(string_split(lower({cleaned_text}), ' '), lambda token: token <> '')"


def terms(body: str) -> str:
    """Return SQL that tokenizes a post body and removes stop words. The ``stop_list`` relation must be in scope."""
    return f"list_filter({tokenize_sql(body)}, lambda token: NOT list_contains(stop_list.words, token))"


def best_answers(answers: str) -> str:
    """Return SQL that selects each question's highest-scoring answer, breaking ties by lowest id."""
    return f"""
    SELECT parent_id AS question_id, id AS answer_id, score FROM {answers} WHERE parent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY score DESC NULLS LAST, id) = 1"""


def corpus_pairs_sql(
    questions: str, answers: str, tags: str, links: str, included_tags: str = LANGUAGES
) -> str:
    """Return SQL that builds the corpus from the four relations. ``questions`` must have a ``date`` column."""
    return f"""
    WITH origins AS (
        SELECT DISTINCT t.tag, q.id AS original_id, b.answer_id
        FROM {questions} q JOIN {tags} t USING (id) JOIN ({best_answers(answers)}) b ON b.question_id = q.id
        WHERE t.tag IN {included_tags}
    ), members AS (
        SELECT 'original' AS kind, tag, original_id AS id, answer_id, original_id FROM origins
        UNION
        SELECT 'duplicate', tag, post_id, answer_id, original_id
        FROM origins JOIN {links} ON related_post_id = original_id
        WHERE link_type_id = 3 AND post_id <> original_id
    )
    SELECT members.*, q.date, q.body AS text FROM members JOIN {questions} q USING (id)"""


BASE_CTES = f"""
languages AS (SELECT unnest(['python', 'java', 'javascript']) AS tag),
dated AS (SELECT *, {parse_staged_timestamp_sql("creation_date")} AS date FROM questions),
marks AS (
    SELECT *, {parse_staged_timestamp_sql("creation_date")} AS date FROM post_links
    WHERE link_type_id = 3 AND post_id <> related_post_id
),
edges AS (SELECT DISTINCT post_id AS id, related_post_id AS original_id FROM marks),
tagged AS (SELECT DISTINCT id, tag FROM question_tags WHERE tag <> '' AND id IN (SELECT id FROM questions)),
corpus AS ({corpus_pairs_sql("dated", "answers", "question_tags", "post_links")}),
duplicate_rows AS (SELECT * FROM corpus WHERE kind = 'duplicate'),
stop_list AS (SELECT coalesce(list(lower(word)), []) AS words FROM stop_words),
bags AS (SELECT id, {terms("body")} AS terms FROM questions, stop_list),
arrivals AS (SELECT DISTINCT ON (id) *, {terms("body")} AS terms FROM incoming_questions, stop_list),
routed AS (SELECT id, tag, terms FROM arrivals JOIN languages ON list_contains(tag_list, tag))
"""

DATASET_CTES = f"""
{BASE_CTES},
shuffled AS (
    SELECT *, percent_rank() OVER (PARTITION BY tag, answer_id ORDER BY md5('42:' || id), id) AS split_rank
    FROM duplicate_rows
),
sides AS (
    SELECT * EXCLUDE (split_rank), CASE WHEN split_rank < 0.75 THEN 'train' ELSE 'test' END AS split FROM shuffled
    UNION ALL
    SELECT *, 'train' FROM corpus WHERE kind = 'original'
),
support AS (
    SELECT tag, answer_id, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows
    FROM sides GROUP BY ALL
),
classes AS (
    SELECT *, (row_number() OVER (PARTITION BY tag ORDER BY train_rows DESC, answer_id::VARCHAR) - 1)::INT AS label,
           (sum(train_rows) OVER (PARTITION BY tag))::BIGINT AS tag_rows
    FROM support WHERE train_rows > 20
),
model_rows AS (
    SELECT sides.*, label, tag_rows, terms FROM sides JOIN classes USING (tag, answer_id) JOIN bags USING (id)
),
row_terms AS (
    SELECT tag, id, answer_id, label, split, tag_rows, term, count(*) AS tf
    FROM (SELECT *, unnest(terms) AS term FROM model_rows) GROUP BY ALL
),
training_terms AS (
    SELECT tag, term, sum(tf)::BIGINT AS occurrences, count(*) AS df,
           ln((any_value(tag_rows) + 1) / (count(*) + 1)) AS idf
    FROM row_terms WHERE split = 'train' GROUP BY tag, term
)
"""
