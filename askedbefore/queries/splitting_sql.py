"""DuckDB SQL for the results of :mod:`askedbefore.queries.splitting`."""

from askedbefore.queries.inputs_sql import DATASET_CTES

STRATIFIED_SPLIT = f"""
WITH {DATASET_CTES}
SELECT tag, id, answer_id, split_rank, CASE WHEN split_rank < 0.75 THEN 'train' ELSE 'test' END AS split
FROM shuffled
"""

MODEL_SETS = f"WITH {DATASET_CTES} SELECT tag, id, answer_id, split, kind, date, text FROM model_rows"

CLASS_SUPPORT = f"WITH {DATASET_CTES} SELECT *, train_rows > 20 AS kept FROM support"

CLASS_LABELS = (
    f"WITH {DATASET_CTES} SELECT tag, answer_id, train_rows, label FROM classes"
)

CLASS_BALANCE = f"""
WITH {DATASET_CTES}
SELECT tag, answer_id, tag_rows AS train_rows, classes.train_rows AS positives, tag_rows - positives AS negatives,
       negatives / tag_rows AS positive_weight, positives / tag_rows AS negative_weight
FROM classes
"""

WEIGHTED_BINARY_LABELS = f"""
WITH {DATASET_CTES}
SELECT tag, id, model_rows.answer_id, target.answer_id AS target_answer_id,
       (model_rows.label = 0)::DOUBLE AS binary_label,
       CASE WHEN model_rows.label = 0 THEN target.tag_rows - train_rows ELSE train_rows END / target.tag_rows AS weight
FROM model_rows JOIN classes target USING (tag) WHERE target.label = 0 AND split = 'train'
"""

THRESHOLD_SWEEP = f"""
WITH {DATASET_CTES}, swept AS (
    SELECT *, train_rows > threshold AS kept, train_rows + test_rows - 1 AS size
    FROM (SELECT tag, unnest([12, 13, 20, 30, 50]) AS threshold FROM languages) LEFT JOIN support USING (tag)
)
SELECT tag, threshold, count(*) FILTER (kept) AS num_classes,
       coalesce(sum(train_rows) FILTER (kept), 0)::BIGINT AS train_rows,
       coalesce(sum(test_rows) FILTER (kept), 0)::BIGINT AS test_rows,
       coalesce(sum(size) FILTER (kept), 0) / nullif(sum(size), 0) AS duplicate_share
FROM swept GROUP BY tag, threshold
"""

AMBIGUOUS_DUPLICATES = f"""
WITH {DATASET_CTES}
SELECT tag, id, list(answer_id ORDER BY answer_id) AS answer_ids, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows, count(DISTINCT split) = 2 AS on_both_sides
FROM model_rows GROUP BY tag, id HAVING count(*) > 1
"""
