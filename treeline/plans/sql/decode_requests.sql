-- One typed row per data entry of each valid request, values matched by column name.
WITH f AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
p AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) THEN 'malformed_json'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.columns'), '') <> 'ARRAY'
              OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY'
              OR len(list_filter(json_extract(body, '$.data[*]'), lambda r: json_type(r) <> 'ARRAY')) > 0 THEN 'bad_shape'
         WHEN len(json_extract_string(body, '$.columns[*]')) <> len(list_distinct(json_extract_string(body, '$.columns[*]'))) THEN 'repeated_column'
         WHEN NOT list_has_all(json_extract_string(body, '$.columns[*]'), ['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) THEN 'missing_column'
         WHEN len(list_filter(json_extract(body, '$.data[*]'), lambda r: json_array_length(r) <> json_array_length(body, '$.columns'))) > 0 THEN 'ragged_row'
         WHEN len(list_filter(json_extract(body, '$.data[*]'),
                  lambda r: len(list_filter(json_extract(r, '$[*]'), lambda e: json_type(e) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) > 0)) > 0 THEN 'bad_value'
         WHEN json_type(body, '$.index') IS NOT NULL AND (
              json_type(body, '$.index') <> 'ARRAY'
              OR json_array_length(body, '$.index') <> json_array_length(body, '$.data')
              OR len(list_filter(json_extract(body, '$.index[*]'), lambda e: json_type(e) NOT IN ('BIGINT', 'UBIGINT'))) > 0) THEN 'index_mismatch'
    END AS reason
  FROM f
),
v AS (SELECT request_id, body, json_extract_string(body, '$.columns[*]') AS cols FROM p WHERE reason IS NULL),
e AS (
  SELECT request_id, body, cols, pos - 1 AS position, json_extract(body, '$.data[' || (pos - 1) || ']') AS r
  FROM v, range(1, CAST(json_array_length(body, '$.data') AS BIGINT) + 1) t(pos)
)
SELECT request_id, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(body, '$.index') IS NULL THEN position
       ELSE CAST(json_extract(body, '$.index[' || position || ']') AS BIGINT) END AS index_label,
  CAST(json_extract(r, '$[' || (list_position(cols, 'sepal_length') - 1) || ']') AS DOUBLE) AS sepal_length,
  CAST(json_extract(r, '$[' || (list_position(cols, 'sepal_width') - 1) || ']') AS DOUBLE) AS sepal_width,
  CAST(json_extract(r, '$[' || (list_position(cols, 'petal_length') - 1) || ']') AS DOUBLE) AS petal_length,
  CAST(json_extract(r, '$[' || (list_position(cols, 'petal_width') - 1) || ']') AS DOUBLE) AS petal_width
FROM e
