-- Refused shortlist requests with the first rule they break: unknown job id,
-- size outside 1..10, a missing weight, weights not summing to 1 within 0.01.
WITH checked AS (
    SELECT r.request_id, r.job_id,
           CASE WHEN r.job_id NOT IN (SELECT job_id FROM job_postings) OR r.job_id IS NULL THEN 'unknown_job'
                WHEN r.top_k IS NULL OR r.top_k < 1 OR r.top_k > 10 THEN 'bad_top_k'
                WHEN r.w_skills IS NULL OR r.w_content IS NULL OR r.w_collaborative IS NULL OR r.w_feature IS NULL
                    THEN 'missing_weight'
                WHEN abs(r.w_skills + r.w_content + r.w_collaborative + r.w_feature - 1.0) > 0.01 THEN 'bad_weight_sum'
           END AS reason
    FROM shortlist_requests r
)
SELECT request_id, job_id, reason FROM checked WHERE reason IS NOT NULL
