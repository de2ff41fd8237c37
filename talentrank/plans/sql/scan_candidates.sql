-- The raw candidate table: a text cell exactly equal to a reader null token
-- becomes NULL; whatsapp is renamed phone.
WITH scanned AS (
    SELECT candidate_id, submitted_at,
           CASE WHEN COLUMNS(* EXCLUDE (candidate_id, submitted_at)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN NULL ELSE COLUMNS(* EXCLUDE (candidate_id, submitted_at)) END
    FROM applicants
)
SELECT candidate_id, submitted_at, full_name, email, whatsapp AS phone, birth_date, desired_position, experience,
       education, major, skills, expected_salary, address, status
FROM scanned
