-- The job table after job form edits: for each job id, the valid edit (job id
-- and title non-empty) with the latest edited_at, ties to the larger edit_id,
-- replaces the posting or adds a job; skill lists are the edit's non-empty
-- stripped lines.
WITH valid AS (
    SELECT * FROM job_edits
    WHERE job_id IS NOT NULL AND job_id <> '' AND title IS NOT NULL AND title <> ''
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY edited_at DESC, edit_id DESC) = 1
), edited AS (
    SELECT job_id, title, description,
           list_filter(list_transform(string_split(coalesce(required_text, ''), chr(10)),
                       lambda s: regexp_replace(s, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: s <> '') AS required_skills,
           list_filter(list_transform(string_split(coalesce(preferred_text, ''), chr(10)),
                       lambda s: regexp_replace(s, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: s <> '') AS preferred_skills,
           [lower(title), 'job', 'position'] AS keywords,
           min_experience, max_experience, preferred_education, salary_min, salary_max,
           'edit' AS source, edit_id
    FROM latest
)
SELECT * FROM edited
UNION ALL
SELECT job_id, title, description, required_skills, preferred_skills, keywords, min_experience, max_experience,
       preferred_education, salary_min, salary_max, 'posting' AS source, NULL::BIGINT AS edit_id
FROM job_postings
WHERE job_id NOT IN (SELECT job_id FROM latest)
