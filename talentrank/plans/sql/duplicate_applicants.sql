-- Email addresses (null tokens removed, stripped, lower-cased) held by more
-- than one applicant row.
WITH keyed AS (
    SELECT candidate_id,
           lower(regexp_replace(CASE WHEN email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE email END,
                                '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email_key
    FROM applicants
)
SELECT email_key, count(*)::BIGINT AS rows, min(candidate_id) AS first_candidate_id,
       max(candidate_id) AS last_candidate_id
FROM keyed
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key
HAVING count(*) > 1
