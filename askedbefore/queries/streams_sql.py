"""DuckDB SQL for the final tables of :mod:`askedbefore.queries.streams`."""

from askedbefore.queries.corpus_sql import BEST_ANSWERS
from askedbefore.queries.ingest_sql import XML_RECORDS
from askedbefore.queries.inputs_sql import BASE_CTES, parse_staged_timestamp_sql

CURRENT_LINKS = f"""
WITH {XML_RECORDS}
SELECT * FROM new_links
UNION
SELECT id, {parse_staged_timestamp_sql("creation_date")}, post_id, related_post_id, link_type_id, NULL
FROM post_links WHERE id NOT IN (SELECT id FROM new_links)
"""

CLASS_GROWTH = f"""
WITH {BASE_CTES}, first_links AS (
    SELECT post_id AS id, related_post_id AS original_id, min(date) AS linked_at FROM marks GROUP BY ALL
)
SELECT tag, answer_id, count(*) AS duplicates, count(*) >= 27 AS trainable,
       list(linked_at ORDER BY linked_at NULLS LAST)[27] AS trainable_at
FROM duplicate_rows JOIN first_links USING (id, original_id) GROUP BY tag, answer_id
"""

QUICK_DUPLICATES = f"""
WITH {BASE_CTES}
SELECT DISTINCT marks.id AS link_id, dated.id, related_post_id AS original_id, dated.date AS asked_at,
       marks.date AS linked_at, date_diff('second', dated.date, marks.date) AS delay_seconds
FROM marks JOIN dated ON dated.id = post_id WHERE delay_seconds BETWEEN 0 AND 86400
"""

CURRENT_BEST_ANSWERS = f"SELECT * EXCLUDE (tied_answers) FROM ({BEST_ANSWERS})"

HOURLY_INTAKE = f"""
WITH {BASE_CTES}
SELECT coalesce(tag, 'other') AS tag, date_trunc('hour', make_timestamp(epoch_us(asked_at))) AS hour_start,
       count(*) AS question_count, count(*) FILTER (epoch_us(sent_at) - epoch_us(asked_at) > 3600e6) AS late_count
FROM arrivals LEFT JOIN routed USING (id) WHERE asked_at IS NOT NULL GROUP BY ALL
"""

DOCUMENT_FREQUENCIES = f"""
WITH {BASE_CTES}, everything AS (SELECT terms, true AS staged FROM bags UNION ALL SELECT terms, false FROM arrivals)
SELECT term, count(*) FILTER (staged) AS staged_df, count(*) FILTER (NOT staged) AS incoming_df,
       ln(((SELECT count(*) FROM everything) + 1) / (count(*) + 1)) AS idf
FROM (SELECT unnest(list_distinct(terms)) AS term, staged FROM everything) GROUP BY term
"""
