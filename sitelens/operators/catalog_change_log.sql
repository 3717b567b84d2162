-- Fields that changed between consecutive records of each module, ordered by
-- recording time then entry id; NULL equals NULL and differs from ''.
WITH r AS (
  SELECT *,
         lag(entry_id) OVER w AS prev_entry_id,
         lag(age_range) OVER w AS p_age_range,
         lag(category) OVER w AS p_category,
         lag(description) OVER w AS p_description,
         lag(file_count) OVER w AS p_file_count,
         lag(index_mod_sample_url) OVER w AS p_index_mod_sample_url,
         lag(is_hidden) OVER w AS p_is_hidden,
         lag(ksize) OVER w AS p_ksize,
         lag(lang) OVER w AS p_lang,
         lag(logo_url) OVER w AS p_logo_url,
         lag(moddir) OVER w AS p_moddir,
         lag(module_id) OVER w AS p_module_id,
         lag(perma_ref) OVER w AS p_perma_ref,
         lag(prereq_id) OVER w AS p_prereq_id,
         lag(prereq_note) OVER w AS p_prereq_note,
         lag(rating) OVER w AS p_rating,
         lag(requires_update) OVER w AS p_requires_update,
         lag(rsync_url) OVER w AS p_rsync_url,
         lag(source_url) OVER w AS p_source_url,
         lag(title) OVER w AS p_title,
         lag(type) OVER w AS p_type,
         lag(version) OVER w AS p_version,
         lag(zip_etag) OVER w AS p_zip_etag,
         lag(zip_ftp_url) OVER w AS p_zip_ftp_url,
         lag(zip_http_url) OVER w AS p_zip_http_url,
         lag(zip_last_modified) OVER w AS p_zip_last_modified,
         lag(zip_size) OVER w AS p_zip_size
  FROM catalog_entries
  WHERE module_id IS NOT NULL
  WINDOW w AS (PARTITION BY module_id ORDER BY recorded_at, entry_id)
)
SELECT module_id, entry_id, prev_entry_id,
  list_filter([
    CASE WHEN age_range IS DISTINCT FROM p_age_range THEN 'age_range' END,
    CASE WHEN category IS DISTINCT FROM p_category THEN 'category' END,
    CASE WHEN description IS DISTINCT FROM p_description THEN 'description' END,
    CASE WHEN file_count IS DISTINCT FROM p_file_count THEN 'file_count' END,
    CASE WHEN index_mod_sample_url IS DISTINCT FROM p_index_mod_sample_url THEN 'index_mod_sample_url' END,
    CASE WHEN is_hidden IS DISTINCT FROM p_is_hidden THEN 'is_hidden' END,
    CASE WHEN ksize IS DISTINCT FROM p_ksize THEN 'ksize' END,
    CASE WHEN lang IS DISTINCT FROM p_lang THEN 'lang' END,
    CASE WHEN logo_url IS DISTINCT FROM p_logo_url THEN 'logo_url' END,
    CASE WHEN moddir IS DISTINCT FROM p_moddir THEN 'moddir' END,
    CASE WHEN module_id IS DISTINCT FROM p_module_id THEN 'module_id' END,
    CASE WHEN perma_ref IS DISTINCT FROM p_perma_ref THEN 'perma_ref' END,
    CASE WHEN prereq_id IS DISTINCT FROM p_prereq_id THEN 'prereq_id' END,
    CASE WHEN prereq_note IS DISTINCT FROM p_prereq_note THEN 'prereq_note' END,
    CASE WHEN rating IS DISTINCT FROM p_rating THEN 'rating' END,
    CASE WHEN requires_update IS DISTINCT FROM p_requires_update THEN 'requires_update' END,
    CASE WHEN rsync_url IS DISTINCT FROM p_rsync_url THEN 'rsync_url' END,
    CASE WHEN source_url IS DISTINCT FROM p_source_url THEN 'source_url' END,
    CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
    CASE WHEN type IS DISTINCT FROM p_type THEN 'type' END,
    CASE WHEN version IS DISTINCT FROM p_version THEN 'version' END,
    CASE WHEN zip_etag IS DISTINCT FROM p_zip_etag THEN 'zip_etag' END,
    CASE WHEN zip_ftp_url IS DISTINCT FROM p_zip_ftp_url THEN 'zip_ftp_url' END,
    CASE WHEN zip_http_url IS DISTINCT FROM p_zip_http_url THEN 'zip_http_url' END,
    CASE WHEN zip_last_modified IS DISTINCT FROM p_zip_last_modified THEN 'zip_last_modified' END,
    CASE WHEN zip_size IS DISTINCT FROM p_zip_size THEN 'zip_size' END
  ], lambda x: x IS NOT NULL) AS changed
FROM r
WHERE prev_entry_id IS NOT NULL
