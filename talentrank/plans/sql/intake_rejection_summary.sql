-- Intake submissions not imported, counted by reason: the validation failure,
-- else an email the pool already holds, else a repeat within the batch.
WITH submitted AS (
    SELECT DISTINCT * FROM intake_rows
), present AS (
    SELECT upload_id, count(full_name) > 0 AS has_full_name, count(desired_position) > 0 AS has_position,
           count(salary) > 0 AS has_salary
    FROM submitted GROUP BY upload_id
), scanned AS (
    SELECT s.upload_id, s.row_no,
           CASE WHEN p.has_full_name THEN s.full_name ELSE s.name END AS full_name,
           s.email,
           CASE WHEN p.has_position THEN s.desired_position ELSE s.position END AS desired_position,
           s.skills,
           CASE WHEN p.has_salary THEN s.salary ELSE '8000000' END AS salary_text
    FROM submitted s JOIN present p USING (upload_id)
), checked AS (
    SELECT upload_id, row_no,
           CASE WHEN full_name IS NULL OR regexp_full_match(full_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_name'
                WHEN email IS NULL OR regexp_full_match(email, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_email'
                WHEN desired_position IS NULL OR regexp_full_match(desired_position, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_position'
                WHEN skills IS NULL OR regexp_full_match(skills, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_skills'
                WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'bad_email'
                WHEN salary_text IS NULL
                     OR NOT regexp_full_match(regexp_replace(salary_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+')
                     OR TRY_CAST(regexp_replace(salary_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) IS NULL
                    THEN 'bad_salary'
           END AS reject_reason
    FROM scanned
), known AS (
    SELECT DISTINCT lower(CASE WHEN email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE email END) AS email_key
    FROM applicants
), valid AS (
    SELECT c.upload_id, c.row_no, lower(s.email) AS email_key
    FROM checked c JOIN scanned s USING (upload_id, row_no)
    WHERE c.reject_reason IS NULL
), kept AS (
    SELECT * FROM valid
    WHERE email_key NOT IN (SELECT email_key FROM known WHERE email_key IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY upload_id, row_no) = 1
), reasons AS (
    SELECT CASE WHEN c.reject_reason IS NOT NULL THEN c.reject_reason
                WHEN lower(s.email) IN (SELECT email_key FROM known WHERE email_key IS NOT NULL) THEN 'known_email'
                ELSE 'repeat_in_batch' END AS reason
    FROM checked c JOIN scanned s USING (upload_id, row_no)
    WHERE (c.upload_id, c.row_no) NOT IN (SELECT (upload_id, row_no) FROM kept)
)
SELECT reason, count(*)::BIGINT AS rows FROM reasons GROUP BY reason
