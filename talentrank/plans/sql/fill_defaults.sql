-- Null tokens become NULL, then the scoring defaults fill the missing fields.
WITH scanned AS (
    SELECT candidate_id, submitted_at,
           CASE WHEN COLUMNS(* EXCLUDE (candidate_id, submitted_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN NULL ELSE COLUMNS(* EXCLUDE (candidate_id, submitted_at)) END
    FROM applicants
)
SELECT candidate_id, full_name, email, whatsapp AS phone, birth_date,
       coalesce(desired_position, 'General') AS desired_position,
       coalesce(experience, 'Fresh Graduate') AS experience,
       coalesce(education, 'Bachelor') AS education,
       coalesce(major, 'General') AS major,
       coalesce(skills, '') AS skills,
       expected_salary,
       coalesce(address, 'Unknown') AS address,
       coalesce(status, 'Available') AS status
FROM scanned
