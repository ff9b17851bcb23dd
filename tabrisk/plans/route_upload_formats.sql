WITH rt AS (
  SELECT upload_id, encoding,
    CASE WHEN regexp_matches(file_name, '^.+(\.[^.]*)$') THEN lower(regexp_extract(file_name, '^.+(\.[^.]*)$', 1)) END AS suffix
  FROM uploads
), rd AS (
  SELECT *, CASE suffix WHEN '.csv' THEN 'csv' WHEN '.xlsx' THEN 'workbook' WHEN '.xlsm' THEN 'workbook' END AS reader FROM rt
)
SELECT upload_id, suffix, reader, reader IS NOT NULL AS accepted, CASE WHEN reader = 'csv' THEN encoding END AS encoding FROM rd
