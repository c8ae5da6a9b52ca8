"""DuckDB reference SQL for :mod:`askedbefore.queries.corpus`."""

from askedbefore.queries.ingest_sql import CSV_RECORDS, XML_RECORDS
from askedbefore.queries.inputs_sql import (
    BASE_CTES,
    LANGUAGES,
    best_answers,
    corpus_pairs_sql,
)

BEST_ANSWERS = f"""
SELECT question_id, answer_id, best.score, count(*) AS answer_count,
       count(*) FILTER (answers.score IS NOT DISTINCT FROM best.score) AS tied_answers
FROM ({best_answers("answers")}) best JOIN answers ON parent_id = question_id GROUP BY ALL
"""

CORPUS = f"WITH {BASE_CTES} SELECT * EXCLUDE (original_id) FROM corpus"

JAVA_CORPUS = f"{CORPUS} WHERE tag = 'java'"

ALL_ANSWERS_CORPUS = f"""
WITH {BASE_CTES}, every_answer AS (
    SELECT tag, dated.id, answers.id AS answer_id, date, dated.body AS text
    FROM dated JOIN tagged USING (id) JOIN answers ON parent_id = dated.id WHERE tag IN {LANGUAGES}
)
SELECT 'original' AS kind, * FROM every_answer
UNION ALL
SELECT 'duplicate', tag, edges.id, answer_id, date, text FROM every_answer JOIN edges ON original_id = every_answer.id
"""

TOP_TAGS_CORPUS = f"""
WITH {BASE_CTES}, popular AS (SELECT tag FROM tagged GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10)
SELECT * EXCLUDE (original_id)
FROM ({corpus_pairs_sql("dated", "answers", "question_tags", "post_links", "(SELECT tag FROM popular)")})
"""

EXPORT_CORPUS = f"""
WITH {CSV_RECORDS}, {XML_RECORDS}
SELECT * EXCLUDE (original_id) FROM ({corpus_pairs_sql("new_questions", "new_answers", "new_tags", "new_links")})
"""

RESOLVING_ANSWERS = f"""
WITH {BASE_CTES}
SELECT tag, answer_id, original_id AS question_id, count(*) AS duplicates,
       count(*) / sum(count(*)) OVER (PARTITION BY tag) AS share,
       (row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, answer_id))::INT AS place
FROM duplicate_rows GROUP BY tag, answer_id, original_id QUALIFY place <= 20
"""

ANSWER_CATALOG = f"""
WITH {BASE_CTES}
SELECT tag, answer_id, original_id AS question_id, title, answers.score AS answer_score,
       answers.body AS answer_body, count(*) AS duplicates, min(date) AS first_asked, max(date) AS last_asked
FROM duplicate_rows JOIN questions ON questions.id = original_id JOIN answers ON answers.id = answer_id
GROUP BY ALL
"""
