"""DuckDB reference SQL for :mod:`askedbefore.queries.graph`."""

from askedbefore.queries.inputs_sql import BASE_CTES

CHAIN_ROOTS = f"""
WITH RECURSIVE {BASE_CTES}, pointers AS (SELECT id, min(original_id) AS original_id FROM edges GROUP BY id),
rooted (id, root_id, hops) AS (
    SELECT id, original_id, 1 FROM pointers WHERE original_id NOT IN (SELECT id FROM pointers)
    UNION ALL
    SELECT pointers.id, root_id, hops + 1 FROM pointers JOIN rooted ON rooted.id = original_id
)
SELECT id, original_id, root_id, hops, root_id IS NULL AS endless FROM pointers LEFT JOIN rooted USING (id)
"""

MERGED_THREADS = f"""
WITH homes AS (
    SELECT id AS member, CASE WHEN root_id IN (SELECT id FROM questions) THEN root_id ELSE id END AS id
    FROM questions LEFT JOIN ({CHAIN_ROOTS}) USING (id)
), sizes AS (SELECT id, count(*) - 1 AS folded_questions FROM homes GROUP BY id),
tags AS (
    SELECT homes.id, list(DISTINCT tag ORDER BY tag) AS tag_list
    FROM homes JOIN question_tags ON question_tags.id = member WHERE tag <> '' GROUP BY ALL
), pooled AS (
    SELECT homes.id, count(*) AS answer_count, first(answers.id ORDER BY score DESC NULLS LAST, answers.id) AS best
    FROM homes JOIN answers ON parent_id = member GROUP BY ALL
)
SELECT id, title, folded_questions, coalesce(tag_list, []) AS tag_list, coalesce(answer_count, 0) AS answer_count,
       best AS best_answer_id
FROM questions JOIN sizes USING (id) LEFT JOIN tags USING (id) LEFT JOIN pooled USING (id)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {BASE_CTES},
both_ways AS (SELECT id AS a, original_id AS b FROM edges UNION SELECT original_id, id FROM edges),
lowest (id, group_id) USING KEY (id) AS (
    SELECT DISTINCT a, a FROM both_ways
    UNION ALL
    SELECT b, min(lowest.group_id)
    FROM lowest JOIN both_ways ON a = lowest.id JOIN recurring.lowest known ON known.id = b
    WHERE lowest.group_id < known.group_id GROUP BY b
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
"""

TRANSITIVE_PAIRS = f"""
WITH RECURSIVE {BASE_CTES}, paths (id, original_id, hops) USING KEY (id, original_id) AS (
    SELECT id, original_id, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.id, edges.original_id, paths.hops + 1
    FROM paths JOIN edges ON edges.id = paths.original_id
    ANTI JOIN recurring.paths known ON known.id = paths.id AND known.original_id = edges.original_id
    WHERE paths.id <> edges.original_id
)
SELECT tag, paths.id, answer_id, original_id, hops
FROM paths JOIN corpus USING (original_id) WHERE kind = 'original' AND paths.id IN (SELECT id FROM questions)
"""

_PAGE_RANK_STEPS = ",".join(f"""
step_{step + 1} AS MATERIALIZED (
    SELECT id, in_links, out_links, total, 0.15 / total + 0.85 * (
        coalesce(received, 0) + (SELECT coalesce(sum(importance), 0) FROM step_{step} WHERE out_links = 0) / total
    ) AS importance
    FROM step_{step} LEFT JOIN (
        SELECT related_post_id AS id, sum(importance / out_links) AS received
        FROM arrows JOIN step_{step} ON step_{step}.id = post_id GROUP BY related_post_id
    ) USING (id)
)""" for step in range(20))

PAGE_RANK = f"""
WITH arrows AS (
    SELECT DISTINCT post_id, related_post_id FROM post_links WHERE link_type_id IN (1, 3) AND post_id <> related_post_id
), step_0 AS MATERIALIZED (
    SELECT id, count(*) FILTER (incoming) AS in_links, count(*) FILTER (NOT incoming) AS out_links,
           count(*) OVER () AS total, 1 / count(*) OVER () AS importance
    FROM (SELECT post_id AS id, false AS incoming FROM arrows UNION ALL SELECT related_post_id, true FROM arrows)
    GROUP BY id
), {_PAGE_RANK_STEPS}
SELECT id, importance, in_links, out_links FROM step_20
"""
