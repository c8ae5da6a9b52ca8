"""DuckDB reference SQL for :mod:`askedbefore.queries.refresh`."""

from askedbefore.queries.ingest_sql import CSV_RECORDS, XML_RECORDS
from askedbefore.queries.inputs_sql import BASE_CTES, best_answers, corpus_pairs_sql


def _upsert_sql(target: str, source: str, columns: str) -> str:
    return f"""(
    SELECT {columns} FROM {target} WHERE id NOT IN (SELECT id FROM {source})
    UNION ALL SELECT {columns} FROM {source})"""


_MERGED_ANSWERS = _upsert_sql("answers", "new_answers", "id, parent_id, score")
_MERGED_PAIRS = corpus_pairs_sql(
    _upsert_sql("dated", "new_questions", "id, date, body"),
    _MERGED_ANSWERS,
    _upsert_sql("question_tags", "new_tags", "id, tag"),
    _upsert_sql("post_links", "new_links", "post_id, related_post_id, link_type_id"),
)

MERGED_QUESTIONS = f"""
WITH {BASE_CTES}, {CSV_RECORDS}
SELECT *, CASE WHEN id NOT IN (SELECT id FROM new_questions) THEN 'kept'
               WHEN id IN (SELECT id FROM questions) THEN 'replaced' ELSE 'inserted' END AS origin
FROM {_upsert_sql("dated", "new_questions", "id, owner_user_id, date AS creation_date, score, title, body")}
"""

BEST_ANSWER_CHANGES = f"""
WITH {CSV_RECORDS}
SELECT question_id, earlier.answer_id AS old_answer_id, earlier.score AS old_score,
       later.answer_id AS new_answer_id, later.score AS new_score
FROM ({best_answers("answers")}) earlier FULL JOIN ({best_answers(_MERGED_ANSWERS)}) later USING (question_id)
WHERE earlier.answer_id IS DISTINCT FROM later.answer_id
"""

CORPUS_CHANGES = f"""
WITH {BASE_CTES}, {CSV_RECORDS}, {XML_RECORDS}, refreshed AS ({_MERGED_PAIRS})
SELECT kind, tag, id, answer_id,
       CASE WHEN refreshed.original_id IS NULL THEN corpus.date ELSE refreshed.date END AS date,
       CASE WHEN refreshed.original_id IS NULL THEN corpus.text ELSE refreshed.text END AS text,
       CASE WHEN refreshed.original_id IS NULL THEN 'deleted'
            WHEN corpus.original_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM corpus FULL JOIN refreshed USING (kind, tag, id, answer_id)
WHERE change_type <> 'updated'
   OR corpus.date IS DISTINCT FROM refreshed.date OR corpus.text IS DISTINCT FROM refreshed.text
"""

CORPUS_VERSIONS = f"""
WITH {BASE_CTES}, {CSV_RECORDS}, {XML_RECORDS}
SELECT 1 AS edition, * EXCLUDE (original_id) FROM corpus
UNION ALL
SELECT 2, * EXCLUDE (original_id) FROM ({_MERGED_PAIRS})
"""
