-- For every submitted job, how many others were still running, and so whether it found the store busy.
WITH runs AS (
    SELECT *, epoch_us(started_at) AS first_moment,
           coalesce(epoch_us(completed_at), epoch_us(started_at) + 86400000000) AS last_moment
    FROM job_runs),
running AS (
    SELECT job.job_id, count(*) AS others
    FROM runs job JOIN runs other ON other.first_moment <= job.first_moment AND other.last_moment > job.first_moment
    WHERE other.first_moment < job.first_moment OR other.job_id < job.job_id
    GROUP BY ALL)
SELECT job_id, job_type, started_at, coalesce(others, 0) AS jobs_running, others IS NOT NULL AS store_busy
FROM runs LEFT JOIN running USING (job_id)
