-- Rows the candidate filter shows (1 to 5 years of experience, at least 3
-- skills, education exactly 'Bachelor (S1)' after defaults) and the pool total.
WITH scanned AS (
    SELECT candidate_id, CASE WHEN skills IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE skills END AS skills
    FROM applicants
), stripped AS (
    SELECT candidate_id, skills, regexp_replace(skills, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM scanned
), unbracketed AS (
    SELECT candidate_id, skills,
           replace(replace(CASE WHEN length(t) >= 2 AND starts_with(t, '[') AND ends_with(t, ']')
                                THEN substr(t, 2, length(t) - 2) ELSE t END, '''', ''), '"', '') AS t
    FROM stripped
), pieces AS (
    SELECT candidate_id, skills,
           CASE WHEN contains(t, ',') THEN string_split(t, ',')
                WHEN contains(t, ';') THEN string_split(t, ';')
                WHEN contains(t, '|') THEN string_split(t, '|')
                WHEN contains(t, chr(10)) THEN string_split(t, chr(10))
                WHEN contains(t, chr(9)) THEN string_split(t, chr(9))
                ELSE [t] END AS pieces
    FROM unbracketed
), parsed AS (
    SELECT candidate_id,
           CASE WHEN skills IS NULL THEN []::VARCHAR[]
                ELSE list_filter(list_transform(pieces,
                         lambda p: replace(replace(regexp_replace(p, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[', ''), ']', '')),
                         lambda p: length(p) > 1) END AS skills_list
    FROM pieces
),
fields AS (
    SELECT candidate_id,
           CASE WHEN experience IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE experience END AS experience,
           coalesce(CASE WHEN education IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE education END, 'Bachelor')
               AS education,
           coalesce(CASE WHEN desired_position IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE desired_position END, 'General')
               AS desired_position
    FROM applicants
), derived AS (
    SELECT candidate_id, education,
           coalesce(TRY_CAST(nullif(regexp_extract(lower(experience), '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(?:tahun|year)', 1), '')
                    AS INTEGER), 0) AS experience_years
    FROM fields
)
SELECT count(*) FILTER (WHERE d.experience_years BETWEEN 1 AND 5 AND length(p.skills_list) >= 3
                        AND d.education = 'Bachelor (S1)') AS shown,
       count(*) AS total
FROM derived d JOIN parsed p USING (candidate_id)
