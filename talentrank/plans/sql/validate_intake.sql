-- First failed import rule of each distinct intake submission: a name, email,
-- position and skills that are not blank, a well-formed email, and a salary
-- that reads as a whole number.  A column null in every row of an upload is
-- absent there: names fall back to 'name', positions to 'position', and the
-- salary text defaults to '8000000'.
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
)
SELECT upload_id, row_no, reject_reason IS NULL AS valid, reject_reason FROM checked
