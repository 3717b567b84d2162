-- Each catalog record with the first failed check.
SELECT entry_id, perma_ref, reason IS NULL AS valid, reason FROM (
  SELECT entry_id, perma_ref,
    CASE
      WHEN perma_ref IS NULL OR trim(perma_ref) = '' THEN 'no_key'
      WHEN coalesce(zip_http_url, '') = '' AND coalesce(source_url, '') = '' THEN 'no_archive'
      WHEN zip_size IS NOT NULL AND zip_size <> '' AND NOT regexp_full_match(zip_size, '[0-9]+') THEN 'bad_size'
      WHEN lang IS NULL OR lang = '' THEN 'no_lang'
    END AS reason
  FROM catalog_entries)
