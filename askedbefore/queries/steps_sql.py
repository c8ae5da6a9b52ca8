"""DuckDB SQL for the results of :mod:`askedbefore.queries.steps`."""

from askedbefore.queries.inputs_sql import BASE_CTES, LANGUAGES, DATASET_CTES
from askedbefore.queries.text_sql import STRIPPED_BODIES

PARSED_DATES = f"WITH {BASE_CTES} SELECT id, creation_date, date FROM dated"

LANGUAGE_TAGS = f"SELECT DISTINCT id, tag FROM question_tags WHERE tag IN {LANGUAGES}"

DUPLICATE_LINKS = f"WITH {BASE_CTES} SELECT * EXCLUDE (date) FROM marks"

ORIGINAL_PAIRS = f"WITH {BASE_CTES} SELECT tag, id, answer_id, date, text FROM corpus WHERE kind = 'original'"

DUPLICATE_PAIRS = (
    f"WITH {BASE_CTES} SELECT tag, id, answer_id, date, text FROM duplicate_rows"
)

CLASS_COUNTS = f"""
WITH {DATASET_CTES}
SELECT tag, count(label) AS num_classes, coalesce(sum(train_rows), 0)::BIGINT AS train_rows,
       coalesce(sum(test_rows), 0)::BIGINT AS test_rows
FROM languages LEFT JOIN classes USING (tag) GROUP BY tag
"""

LIGHT_TOKENS = rf"""
SELECT id, CASE WHEN spaced = '' THEN [] ELSE string_split(spaced, ' ') END AS tokens
FROM (
    SELECT id, rtrim(regexp_replace(lower(coalesce(stripped, '')), '[\t-\r]', ' ', 'g'), ' ') AS spaced
    FROM ({STRIPPED_BODIES})
)
"""
