"""DuckDB SQL for the results of :mod:`askedbefore.queries.text`."""

from askedbefore.queries.inputs_sql import (
    BASE_CTES,
    LANGUAGES,
    DATASET_CTES,
    clean_text_sql,
    tokenize_sql,
)

STRIPPED_BODIES = r"""
SELECT id, regexp_replace(body, '<pre><code>[^\n\r\x{85}\x{2028}\x{2029}]*?</code></pre>|<[^>]+>', '', 'g') AS stripped
FROM questions
"""

CLEANED_BODIES = f"SELECT id, {clean_text_sql('body')} AS cleaned FROM questions"

QUESTION_TERMS = f"""
WITH {BASE_CTES} SELECT id, len({tokenize_sql("body")})::INT AS token_count, terms FROM questions JOIN bags USING (id)
"""

TERM_WEIGHTS = f"""
WITH {BASE_CTES}, counts AS (
    SELECT id, term, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT id, unnest(terms) AS term FROM bags) GROUP BY id, term
)
SELECT *, tf * ln(((SELECT count(*) FROM questions) + 1) / (df + 1)) AS tf_idf FROM counts
"""

TOP_VOCABULARY = f"""
WITH {DATASET_CTES}
SELECT tag, term, (row_number() OVER (PARTITION BY tag ORDER BY occurrences DESC, term) - 1)::INT AS term_index,
       occurrences, df, idf
FROM training_terms QUALIFY term_index < 500
"""

CLASS_TOP_TERMS = f"""
WITH {DATASET_CTES}, weighted AS (
    SELECT tag, answer_id, term, sum(tf)::BIGINT AS occurrences, sum(tf) * any_value(idf) AS weight
    FROM row_terms JOIN training_terms USING (tag, term) WHERE split = 'train' GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY tag, answer_id ORDER BY round(weight, 9) DESC, term))::INT AS place
FROM weighted QUALIFY place <= 10
"""

COLLOCATIONS = f"""
WITH {BASE_CTES}, phrases AS (
    SELECT tag, first_term, second_term, count(*) AS occurrences, count(DISTINCT id) AS question_count
    FROM (
        SELECT tag, id, unnest(terms[:-2]) AS first_term, unnest(terms[2:]) AS second_term
        FROM tagged JOIN bags USING (id) WHERE tag IN {LANGUAGES} AND len(terms) > 1
    ) GROUP BY ALL
)
SELECT *, ln(occurrences * sum(occurrences) OVER (PARTITION BY tag) / (
    sum(occurrences) OVER (PARTITION BY tag, first_term) * sum(occurrences) OVER (PARTITION BY tag, second_term)
)) AS pmi
FROM phrases QUALIFY occurrences >= 3
"""

# Input rows and terms for the tests' brute-force reference features and models.
MODEL_ROW_TERMS = f"WITH {DATASET_CTES} SELECT tag, id, answer_id, label, split, terms FROM model_rows"

# Exact counts used to validate the sketch estimates.
EXACT_VOCABULARY_SIZES = f"""
WITH {BASE_CTES}
SELECT tag, count(*) AS question_count, sum(len(terms))::BIGINT AS term_count,
       len(list_distinct(flatten(list(terms)))) AS distinct_terms
FROM tagged JOIN bags USING (id) GROUP BY tag
"""

EXACT_TERM_COUNTS = f"""
WITH {BASE_CTES}
SELECT tag, term, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS total_terms
FROM (SELECT tag, unnest(terms) AS term FROM tagged JOIN bags USING (id) WHERE tag IN {LANGUAGES})
GROUP BY tag, term
"""

_WORD = r"[\p{L}\p{M}\p{Nd}_'']+"

SENTENCE_FEATURES = rf"""
WITH cut AS (
    SELECT id, {clean_text_sql("coalesce(body, '')")} AS prose, regexp_extract_all(prose, '{_WORD}') AS words,
           [s FOR s IN string_split(regexp_replace(prose, '([.?!]) ', '\1' || chr(10), 'g'), chr(10)) IF s <> ''] AS all
    FROM prose_bodies
)
SELECT id, len(regexp_extract_all(prose, '{_WORD}|[^ ]'))::INT AS token_count, len(cut.all)::INT AS sentence_count,
       len([s FOR s IN cut.all IF s LIKE '%?'])::INT AS asking_sentences,
       coalesce(list_max([len(regexp_extract_all(s, '{_WORD}')) FOR s IN cut.all]), 0)::INT AS longest_sentence,
       len(words)::INT AS word_count, len([w FOR w IN words IF regexp_matches(w, '^[A-Z]')])::INT AS capital_words,
       len([w FOR w IN words IF regexp_full_match(w, '[0-9]+')])::INT AS number_words,
       list_avg([length(w) FOR w IN words]) AS mean_word_length
FROM cut
"""
