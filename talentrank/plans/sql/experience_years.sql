-- Years of experience: the first digit run followed, after optional white
-- space, by 'tahun' or 'year(s)' in the lower-cased text; otherwise 0.
WITH scanned AS (
    SELECT candidate_id, CASE WHEN experience IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE experience END AS experience
    FROM applicants
)
SELECT candidate_id,
       coalesce(TRY_CAST(nullif(regexp_extract(lower(experience),
           '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:tahun|year)', 1), '')
           AS INTEGER), 0) AS experience_years
FROM scanned
