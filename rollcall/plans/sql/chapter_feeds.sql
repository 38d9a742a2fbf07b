, cells AS (
  SELECT row_id, COLUMNS(lambda c: c NOT IN ('row_id', '_airbyte_extracted_at')) FROM (
    SELECT row_id, nullif(trim(COLUMNS(lambda c: c NOT IN ('row_id', '_airbyte_extracted_at'))), '') FROM chapter_sheet)),
named AS (SELECT * FROM cells WHERE chapter_id IS NOT NULL)
SELECT 'mapping' AS feed, * FROM named WHERE TRY_CAST(chapter_id AS BIGINT) IN (SELECT record_id FROM crm_records WHERE entity = 'partners')
UNION ALL BY NAME
SELECT 'chapters' AS feed, * FROM (
  SELECT * FROM named WHERE lower(chapter_status) = 'active' AND fundraiser_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY fundraiser_id, row_id) = 1)
