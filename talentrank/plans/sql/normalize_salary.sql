-- Expected salary in whole rupiah: commas and full stops deleted, the first
-- digit run read as v, v < 1,000 taken as millions and v < 100,000 as
-- thousands, clamped to 2,000,000 .. 100,000,000; no digits gives 5,000,000.
WITH scanned AS (
    SELECT candidate_id, CASE WHEN expected_salary IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE expected_salary END AS s
    FROM applicants
), digits AS (
    SELECT candidate_id, regexp_extract(replace(replace(coalesce(s, ''), ',', ''), '.', ''), '[0-9]+', 0) AS d
    FROM scanned
), valued AS (
    SELECT candidate_id, d,
           CASE WHEN length(ltrim(d, '0')) > 15 THEN 1000000000000000 ELSE TRY_CAST(d AS BIGINT) END AS v
    FROM digits
)
SELECT candidate_id,
       CASE WHEN d = '' THEN 5000000
            ELSE least(greatest(CASE WHEN v < 1000 THEN v * 1000000 WHEN v < 100000 THEN v * 1000 ELSE v END,
                                2000000), 100000000)
       END::BIGINT AS expected_salary_normalized
FROM valued
