-- Size of the shortlist history: each validly requested job keeps its latest
-- valid request (requested_at, ties to the larger request_id) and shows
-- min(top_k, pool size) rows.
WITH valid AS (
    SELECT * FROM shortlist_requests
    WHERE job_id IN (SELECT job_id FROM job_postings)
      AND top_k BETWEEN 1 AND 10
      AND w_skills IS NOT NULL AND w_content IS NOT NULL AND w_collaborative IS NOT NULL AND w_feature IS NOT NULL
      AND abs(w_skills + w_content + w_collaborative + w_feature - 1.0) <= 0.01
), latest AS (
    SELECT job_id, arg_max(top_k, (requested_at, request_id)) AS top_k FROM valid GROUP BY job_id
), shown AS (
    SELECT job_id, least(top_k, (SELECT count(*) FROM applicants)) AS rows FROM latest
)
SELECT coalesce(sum(rows), 0)::BIGINT AS total_recommendations, count(*)::BIGINT AS jobs_processed,
       CASE WHEN count(*) > 0 THEN sum(rows) / count(*) ELSE 0.0 END AS avg_per_job
FROM shown
