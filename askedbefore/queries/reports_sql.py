"""DuckDB SQL for the results of :mod:`askedbefore.queries.reports`."""

from askedbefore.queries.inputs_sql import (
    BASE_CTES,
    LANGUAGES,
    parse_staged_timestamp_sql,
)


def _missing_question_sql(column: str) -> str:
    return f"({column} IS NULL OR {column} NOT IN (SELECT id FROM questions))"


_INVALID_DATE_COUNT = (
    f"count(*) FILTER ({parse_staged_timestamp_sql('creation_date')} IS NULL)"
)
_CHECKS = {
    "question_bad_date": ("questions", _INVALID_DATE_COUNT),
    "question_no_body": ("questions", "count(*) FILTER (coalesce(body, '') = '')"),
    "question_no_tag": (
        "questions",
        "count(*) FILTER (id NOT IN (SELECT id FROM tagged))",
    ),
    "answer_bad_date": ("answers", _INVALID_DATE_COUNT),
    "answer_no_question": (
        "answers",
        f"count(*) FILTER ({_missing_question_sql('parent_id')})",
    ),
    "answer_before_question": (
        "answers LEFT JOIN dated ON dated.id = parent_id",
        f"count(*) FILTER ({parse_staged_timestamp_sql('answers.creation_date')} < date)",
    ),
    "tag_no_question": (
        "question_tags",
        f"count(*) FILTER ({_missing_question_sql('id')})",
    ),
    "tag_repeated": ("question_tags", "count(*) - count(DISTINCT (id, tag))"),
    "link_bad_date": ("post_links", _INVALID_DATE_COUNT),
    "link_repeated": (
        "post_links",
        "count(*) - count(DISTINCT (post_id, related_post_id, link_type_id))",
    ),
    "link_self": ("post_links", "count(*) FILTER (post_id = related_post_id)"),
    "link_no_question": (
        "post_links",
        f"count(*) FILTER ({_missing_question_sql('post_id')} OR {_missing_question_sql('related_post_id')})",
    ),
}

INTEGRITY_COUNTS = f"WITH {BASE_CTES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, {failure_count_sql} AS failing_rows FROM {source}"
    for name, (source, failure_count_sql) in _CHECKS.items()
)

LINK_FUNNEL = f"""
WITH {BASE_CTES}, classified AS (
    SELECT post_id, related_post_id, count(*) AS copies, CASE
        WHEN link_type_id IS DISTINCT FROM 3 THEN 'other_type'
        WHEN post_id IS NULL OR related_post_id IS NULL THEN 'null_end'
        WHEN post_id = related_post_id THEN 'self_link'
        WHEN {_missing_question_sql("post_id")} THEN 'duplicate_missing'
        WHEN {_missing_question_sql("related_post_id")} THEN 'original_missing'
        WHEN NOT EXISTS (SELECT 1 FROM answers WHERE parent_id = related_post_id) THEN 'original_unanswered'
        WHEN related_post_id NOT IN (SELECT id FROM tagged WHERE tag IN {LANGUAGES}) THEN 'other_tags'
        ELSE 'usable' END AS outcome
    FROM post_links GROUP BY post_id, related_post_id, outcome
), outcomes AS (
    SELECT unnest(['other_type', 'null_end', 'self_link', 'duplicate_missing', 'original_missing',
                   'original_unanswered', 'other_tags', 'usable']) AS outcome
)
SELECT outcome, coalesce(sum(copies), 0)::BIGINT AS link_rows, count(copies) AS distinct_links
FROM outcomes LEFT JOIN classified USING (outcome) GROUP BY outcome
"""

DUPLICATE_HISTOGRAM = f"""
WITH {BASE_CTES}, sizes AS (SELECT tag, count(*) AS size FROM duplicate_rows GROUP BY tag, answer_id),
ranges (size_range, low, high) AS (
    VALUES ('1-2', 1, 2), ('3-4', 3, 4), ('5-10', 5, 10), ('11-20', 11, 20), ('21+', 21, 1e18)
)
SELECT languages.tag, size_range, count(size) AS num_classes, coalesce(sum(size), 0)::BIGINT AS duplicates
FROM languages CROSS JOIN ranges LEFT JOIN sizes ON sizes.tag = languages.tag AND size BETWEEN low AND high
GROUP BY ALL
"""

TAG_OVERVIEW = f"""
WITH {BASE_CTES}, sizes AS (
    SELECT parent_id AS id, count(DISTINCT edges.id) AS size
    FROM answers LEFT JOIN (SELECT * FROM edges SEMI JOIN questions USING (id)) edges ON original_id = parent_id
    GROUP BY parent_id
)
SELECT tag, count(*) AS question_count, count(size) AS answered, coalesce(sum(size), 0)::BIGINT AS duplicate_pairs,
       count(*) FILTER (size > 0) AS classes_with_duplicates, count(*) FILTER (size >= 27) AS trainable_classes
FROM tagged LEFT JOIN sizes USING (id) GROUP BY tag
"""

TAG_AGREEMENT = f"""
WITH {BASE_CTES}, own AS (SELECT id, list(tag) AS tags FROM tagged WHERE tag IN {LANGUAGES} GROUP BY id)
SELECT tag, count(id) AS duplicates, count(id) FILTER (list_contains(tags, tag)) AS same_tag,
       count(id) FILTER (NOT list_contains(tags, tag)) AS other_kept_tag,
       count(id) FILTER (tags IS NULL) AS no_kept_tag, same_tag / nullif(duplicates, 0) AS agreement
FROM languages LEFT JOIN duplicate_rows USING (tag) LEFT JOIN own USING (id) GROUP BY tag
"""

MONTHLY_DUPLICATE_RATE = f"""
WITH {BASE_CTES}
SELECT tag, coalesce(strftime(date, '%Y-%m'), 'unknown') AS asked_month, count(*) AS question_count,
       count(marked.id) AS duplicates, count(marked.id) / count(*) AS duplicate_rate
FROM tagged JOIN dated USING (id) LEFT JOIN (SELECT DISTINCT id FROM edges) marked ON marked.id = dated.id
WHERE tag IN {LANGUAGES} GROUP BY ALL
"""

UNANSWERED_ORIGINALS = f"""
WITH {BASE_CTES}
SELECT questions.id, title, count(DISTINCT edges.id) AS duplicates,
       first(a.id ORDER BY a.score DESC NULLS LAST, a.id NULLS LAST) AS candidate_answer_id,
       max(a.score) AS candidate_score
FROM questions JOIN edges ON original_id = questions.id LEFT JOIN answers a ON a.parent_id = edges.id
WHERE edges.id IN (SELECT id FROM questions) AND NOT EXISTS (SELECT 1 FROM answers WHERE parent_id = questions.id)
GROUP BY ALL
"""

# All link delays per tag in ascending order, used to validate the approximate percentiles.
EXACT_LINK_DELAYS = f"""
WITH {BASE_CTES}, delays AS (
    SELECT dated.id, date_diff('second', dated.date, min(marks.date)) AS delay
    FROM dated JOIN marks ON post_id = dated.id GROUP BY dated.id, dated.date
)
SELECT tag, list(delay ORDER BY delay) AS delays FROM tagged JOIN delays USING (id) WHERE delay >= 0 GROUP BY tag
"""
