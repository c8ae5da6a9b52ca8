"""DuckDB reference SQL for :mod:`askedbefore.queries.ingest`.

XML parsing only supports empty elements, since the dumps contain no other kind.
"""

from __future__ import annotations

from askedbefore.queries.inputs_sql import parse_timestamp_sql


def _parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return rf"(CASE WHEN regexp_full_match({expr}, '-?\d+') THEN try_cast({expr} AS {data_type}) END)"


def _fits(expr: str, data_type: str = "BIGINT") -> str:
    return f"({expr} IS NULL OR {_parse_integer_sql(expr, data_type)} IS NOT NULL)"


def _parse_csv_timestamp_sql(expr: str) -> str:
    return parse_timestamp_sql(
        expr, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", "%Y-%m-%dT%H:%M:%SZ"
    )


def _parse_xml_timestamp_sql(expr: str) -> str:
    return parse_timestamp_sql(
        expr, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", "%Y-%m-%dT%H:%M:%S.%g"
    )


_ESCAPE = r"&(?:lt|gt|amp|quot|apos|#\d+|#x[0-9A-Fa-f]+);"
_ATTRIBUTE = rf"""\s+([A-Za-z_][\w.:-]*)\s*=\s*("(?:[^<&"]|{_ESCAPE})*"|''(?:[^<&'']|{_ESCAPE})*'')"""

CSV_RECORDS = rf"""
csv_lines AS (
    SELECT file_id, table_name, regexp_extract_all(
        array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''),
        '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM csv_files
),
csv_records AS (
    SELECT file_id, table_name, header, place, [
        nullif(nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), 'NA')
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS f
    FROM (
        SELECT file_id, table_name, string_split(lines[1], ',') AS header,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM csv_lines
    )
),
complete AS (SELECT * FROM csv_records WHERE place > 1 AND len(f) = len(header)),
csv_questions AS (
    SELECT file_id, place, {_parse_integer_sql("f[1]")} AS id, {_parse_integer_sql("f[2]")} AS owner_user_id,
           {_parse_csv_timestamp_sql("f[3]")} AS creation_date, f[4] AS closed_date, {_parse_integer_sql("f[5]", "INT")} AS score,
           f[6] AS title, f[7] AS body
    FROM complete
    WHERE table_name = 'questions' AND id IS NOT NULL AND {_fits("f[2]")} AND {_fits("f[5]", "INT")}
),
csv_answers AS (
    SELECT file_id, place, {_parse_integer_sql("f[1]")} AS id, {_parse_integer_sql("f[4]")} AS parent_id,
           {_parse_integer_sql("f[5]", "INT")} AS score
    FROM complete
    WHERE table_name = 'answers' AND id IS NOT NULL
      AND {_fits("f[2]")} AND {_fits("f[4]")} AND {_fits("f[5]", "INT")}
),
csv_tags AS (SELECT {_parse_integer_sql("f[1]")} AS id, f[2] AS tag FROM complete WHERE table_name = 'tags' AND id IS NOT NULL),
new_questions AS (
    SELECT DISTINCT ON (id) *, creation_date AS date FROM csv_questions ORDER BY file_id DESC, place DESC
),
new_answers AS (SELECT DISTINCT ON (id) * FROM csv_answers ORDER BY file_id DESC, place DESC),
new_tags AS (SELECT DISTINCT * FROM csv_tags)
"""

XML_RECORDS = rf"""
xml_records AS (SELECT * FROM xml_lines WHERE regexp_matches(line_text, '^\s*<row')),
elements AS (
    SELECT *, regexp_extract_all(line_text, '{_ATTRIBUTE}', 1) AS names,
           regexp_extract_all(line_text, '{_ATTRIBUTE}', 2) AS quoted
    FROM xml_records
    WHERE regexp_full_match(line_text, '\s*<row(?:{_ATTRIBUTE})*\s*(?:/>|>\s*</row\s*>)\s*')
      AND len(list_distinct(names)) = len(names)
),
attributes AS (
    SELECT line_id, dump_name, attribute, coalesce(array_to_string([
        CASE WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INT)
             WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
             WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
             WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
             ELSE regexp_replace(piece, '[\t\n\r]', ' ', 'g') END
        FOR piece IN regexp_extract_all(raw[2:-2], '&[^;]+;|[^&]+')], ''), '') AS attribute_value
    FROM (SELECT line_id, dump_name, unnest(names) AS attribute, unnest(quoted) AS raw FROM elements)
),
xml_documents AS (
    SELECT line_id, dump_name, map_from_entries(list((attribute, attribute_value))) AS a,
           map_from_entries(list((attribute, nullif(attribute_value, '')))) AS filled
    FROM attributes GROUP BY ALL
),
xml_links AS (
    SELECT {_parse_integer_sql("filled['Id']")} AS id, {_parse_xml_timestamp_sql("filled['CreationDate']")} AS creation_date,
           {_parse_integer_sql("filled['PostId']")} AS post_id, {_parse_integer_sql("filled['RelatedPostId']")} AS related_post_id,
           {_parse_integer_sql("filled['LinkTypeId']", "INT")} AS link_type_id, line_id
    FROM xml_documents
    WHERE dump_name = 'postlinks' AND id IS NOT NULL AND {_fits("filled['PostId']")}
      AND {_fits("filled['RelatedPostId']")} AND {_fits("filled['LinkTypeId']", "INT")}
),
new_links AS (SELECT DISTINCT ON (id) * FROM xml_links ORDER BY line_id DESC)
"""

LOADED_QUESTIONS = (
    f"WITH {CSV_RECORDS} SELECT * EXCLUDE (file_id, place) FROM csv_questions"
)

LOADED_TAGS = f"WITH {CSV_RECORDS} SELECT * FROM csv_tags"

DOCUMENT_ATTRIBUTES = f"WITH {XML_RECORDS} SELECT * FROM attributes"

CONVERTED_LINKS = f"WITH {XML_RECORDS} SELECT * EXCLUDE (line_id) FROM xml_links"

SPLIT_POSTS = f"""
WITH {XML_RECORDS}, posts AS (
    SELECT DISTINCT ON (id) {_parse_integer_sql("a['Id']")} AS id, a, a['PostTypeId'] = '1' AS asks
    FROM xml_documents WHERE dump_name = 'posts' AND a['PostTypeId'] IN ('1', '2') AND id IS NOT NULL
    ORDER BY line_id DESC
)
SELECT id, CASE WHEN asks THEN 'question' ELSE 'answer' END AS kind,
       CASE WHEN NOT asks THEN {_parse_integer_sql("a['ParentId']")} END AS parent_id,
       {_parse_xml_timestamp_sql("a['CreationDate']")} AS creation_date, {_parse_integer_sql("a['Score']", "INT")} AS score, a['Body'] AS body,
       list_sort(list_distinct(regexp_extract_all(
           CASE WHEN asks THEN coalesce(a['Tags'], '') ELSE '' END, '<([^<>]+)>', 1))) AS tag_list
FROM posts
"""

STAGING_COUNTS = f"""
WITH {CSV_RECORDS}, {XML_RECORDS}, seen AS (
    SELECT table_name FROM csv_records WHERE place > 1
    UNION ALL SELECT dump_name FROM xml_records WHERE dump_name = 'postlinks'
), counts (name, accepted, stored) AS (VALUES
    ('questions', (SELECT count(*) FROM csv_questions), (SELECT count(*) FROM new_questions)),
    ('answers', (SELECT count(*) FROM csv_answers), (SELECT count(*) FROM new_answers)),
    ('tags', (SELECT count(*) FROM csv_tags), (SELECT count(*) FROM new_tags)),
    ('postlinks', (SELECT count(*) FROM xml_links), (SELECT count(*) FROM new_links))
)
SELECT name AS table_name, count(seen.table_name) AS records, records - accepted AS rejected,
       accepted - stored AS superseded, stored
FROM counts LEFT JOIN seen ON seen.table_name = name GROUP BY name, accepted, stored
"""

CSV_TYPES = f"""
WITH {CSV_RECORDS}, cells AS (
    SELECT table_name, unnest(header) AS column_name, unnest(f) AS cell FROM complete
    UNION ALL SELECT table_name, unnest(header), NULL FROM csv_records WHERE place = 1
)
SELECT table_name, column_name, count(cell) AS filled, count({_parse_integer_sql("cell")}) AS integers,
       count({_parse_csv_timestamp_sql("cell")}) AS timestamps,
       CASE filled WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN timestamps THEN 'timestamp'
                   ELSE 'string' END AS inferred_type
FROM cells GROUP BY table_name, column_name
"""

ATTRIBUTE_PROFILE = rf"""
WITH {XML_RECORDS}, totals AS (SELECT dump_name, count(*) AS total FROM elements GROUP BY ALL)
SELECT dump_name, attribute, count(*) AS records, count(*) / any_value(total) AS share,
       count(DISTINCT attribute_value) AS distinct_values,
       count(*) FILTER (regexp_full_match(attribute_value, '-?\d+')) AS integer_values,
       max(length(attribute_value))::INT AS max_length
FROM attributes JOIN totals USING (dump_name) GROUP BY ALL
"""

_COLUMNS = {
    "questions": "id owner_user_id creation_date closed_date score title body",
    "answers": "id owner_user_id creation_date parent_id score body",
    "question_tags": "id tag",
    "post_links": "id creation_date post_id related_post_id link_type_id",
}
_TEXT_COLUMNS = ("creation_date", "closed_date", "title", "body", "tag")

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {f"coalesce(sum(length({column})), 0)" if column in _TEXT_COLUMNS else "NULL"}::BIGINT AS total_chars
    FROM {table}""" for table, columns in _COLUMNS.items() for column in columns.split()
)
