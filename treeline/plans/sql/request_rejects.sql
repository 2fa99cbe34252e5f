-- Earliest delivery of each request that cannot be answered, with the first failing check.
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
)
SELECT request_id, client_id, received_at, reason FROM p WHERE reason IS NOT NULL
