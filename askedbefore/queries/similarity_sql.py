"""DuckDB SQL for the results of :mod:`askedbefore.queries.similarity`."""

from askedbefore.queries.inputs_sql import BASE_CTES, DATASET_CTES


def _overlap_scores_sql(questions: str) -> str:
    return f"""
    SELECT q.*, o.label AS class_label, o.answer_id AS class_id,
           coalesce(len(list_intersect(q.terms, o.terms))
                    / nullif(len(list_distinct(q.terms || o.terms)), 0), 0) AS score
    FROM {questions} q JOIN model_rows o ON o.tag = q.tag AND o.kind = 'original'"""


_TEST_OVERLAPS = f"""
{DATASET_CTES},
scored AS ({_overlap_scores_sql("(SELECT * FROM model_rows WHERE split = 'test')")}),
own_places AS (
    SELECT tag, id, answer_id, label, score AS true_score,
           (row_number() OVER (PARTITION BY tag, id, answer_id ORDER BY score DESC, class_label))::INT AS true_rank,
           (count(*) OVER (PARTITION BY tag, id, answer_id, score) - 1)::INT AS tied_classes
    FROM scored QUALIFY class_label = label
)
"""

OVERLAP_SCORE_LISTS = f"""
WITH {_TEST_OVERLAPS}
SELECT tag, id, answer_id, label, list(score ORDER BY class_label) AS scores FROM scored GROUP BY ALL
"""

OVERLAP_SUGGESTIONS = f"""
WITH {DATASET_CTES}
SELECT id, tag, class_id AS answer_id, score,
       (row_number() OVER (PARTITION BY id, tag ORDER BY score DESC, class_label))::INT AS answer_rank
FROM ({_overlap_scores_sql("routed")}) QUALIFY answer_rank <= 5
"""

OVERLAP_TRUE_RANKS = f"WITH {_TEST_OVERLAPS} SELECT * EXCLUDE (label) FROM own_places"

BASELINE_RANKS = f"""
WITH {_TEST_OVERLAPS}, ranks AS (
    SELECT tag, 'popularity' AS baseline, label + 1 AS place, answer_id FROM own_places
    UNION ALL SELECT tag, 'overlap', true_rank, answer_id FROM own_places
), sizes AS (
    SELECT tag, unnest(['popularity', 'overlap']) AS baseline, count(answer_id) AS num_classes
    FROM languages LEFT JOIN classes USING (tag) GROUP BY tag
)
SELECT tag, baseline, num_classes, count(place) AS test_rows, avg(place) AS average_rank,
       avg((place = 1)::INT) AS first_share, (nullif(num_classes, 0) + 1) / 2 AS chance_rank
FROM sizes LEFT JOIN ranks USING (tag, baseline) GROUP BY tag, baseline, num_classes
"""

_UNIT_VECTORS = f"""
{DATASET_CTES}, units AS (
    SELECT tag, id, answer_id, label, split, term,
           tf * idf / nullif(sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY tag, id, answer_id)), 0) AS weight
    FROM row_terms JOIN training_terms USING (tag, term)
)
"""

CENTROID_RANKS = f"""
WITH {_UNIT_VECTORS}, centroids AS (
    SELECT tag, label AS class_label, term,
           sum(weight) / nullif(sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY tag, label)), 0) AS direction
    FROM units WHERE split = 'train' GROUP BY tag, label, term
), products AS (
    SELECT tag, id, answer_id, class_label, sum(weight * direction) AS cosine
    FROM units JOIN centroids USING (tag, term) WHERE split = 'test' GROUP BY ALL
), scored AS (
    SELECT tag, id, answer_id, class_id, class_label, coalesce(cosine, 0) AS score
    FROM model_rows JOIN (SELECT tag, answer_id AS class_id, label AS class_label FROM classes) USING (tag)
    LEFT JOIN products USING (tag, id, answer_id, class_label) WHERE split = 'test'
)
SELECT tag, id, answer_id, score AS true_score, (row_number() OVER best_first)::INT AS true_rank,
       first_value(class_id) OVER best_first AS top_answer_id
FROM scored WINDOW best_first AS (PARTITION BY tag, id, answer_id ORDER BY round(score, 9) DESC, class_label)
QUALIFY class_id = answer_id
"""

SUSPECT_DUPLICATES = f"""
WITH {_UNIT_VECTORS}, sums AS (
    SELECT tag, answer_id AS class_id, label AS class_label, term, sum(weight) AS total,
           sum(sum(weight) ** 2) OVER (PARTITION BY tag, label) AS squared
    FROM units WHERE split = 'train' GROUP BY tag, answer_id, label, term
), others AS (
    SELECT *, total - CASE WHEN split = 'train' AND class_id = answer_id THEN weight ELSE 0 END AS rest
    FROM units JOIN sums USING (tag, term)
), cosines AS (
    SELECT tag, id, answer_id, class_id, class_label,
           sum(weight * rest) / sqrt(greatest(any_value(squared) + sum(rest ** 2 - total ** 2), 1e-6)) AS cosine
    FROM others GROUP BY ALL
)
SELECT tag, id, answer_id,
       coalesce(max(cosine) FILTER (class_id = answer_id) OVER (PARTITION BY tag, id, answer_id), 0) AS own_score,
       class_id AS closer_answer_id, cosine AS closer_score
FROM cosines SEMI JOIN duplicate_rows USING (tag, id, answer_id)
QUALIFY row_number() OVER (PARTITION BY tag, id, answer_id ORDER BY cosine DESC, class_label) = 1
    AND closer_score - own_score >= 0.1
"""

# All originals with cosine similarity >= 0.3 to an incoming question, used to validate the pruned search.
EXACT_CLOSE_ORIGINALS = f"""
WITH {BASE_CTES}, candidates AS (
    SELECT tag, id, answer_id, terms, count(*) OVER (PARTITION BY tag) AS total
    FROM corpus JOIN bags USING (id) WHERE kind = 'original'
), counts AS (
    SELECT tag, id, answer_id, total, term, count(*) AS tf FROM (
        SELECT tag, id, answer_id, total, unnest(terms) AS term FROM candidates
        UNION ALL SELECT tag, id, NULL, NULL, unnest(terms) FROM routed
    ) GROUP BY ALL
), rarity AS (
    SELECT tag, term, ln((any_value(total) + 1) / (count(*) + 1)) AS idf
    FROM counts WHERE answer_id IS NOT NULL GROUP BY ALL
), units AS (
    SELECT tag, id, answer_id, term,
           tf * idf / nullif(sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY tag, id, answer_id)), 0) AS weight
    FROM counts JOIN rarity USING (tag, term)
)
SELECT q.id, tag, o.id AS original_id, o.answer_id, sum(q.weight * o.weight) AS cosine
FROM units q JOIN units o USING (tag, term) WHERE q.answer_id IS NULL AND o.answer_id IS NOT NULL
GROUP BY ALL HAVING cosine >= 0.3
"""
