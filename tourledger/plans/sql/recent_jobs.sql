-- Every running job and the 20 that finished last, with their outcomes.
SELECT job_id, CASE WHEN completed_at IS NOT NULL THEN row_number()
       OVER (ORDER BY completed_at DESC NULLS LAST, job_id DESC) END AS place,
       job_type, started_at, completed_at, job_status, item_count, error_text
FROM job_runs JOIN {{stream_job_outcomes}} USING (job_id)
QUALIFY coalesce(place, 0) <= 20
