-- For each job type and month: how many runs completed or failed, what they loaded and how long they took.
SELECT job_type,
       strftime(make_timestamp(epoch_us(started_at)), '%Y-%m') AS start_month,
       count(*) AS run_count,
       count(*) FILTER (job_status = 'completed') AS completed_count,
       count(*) FILTER (job_status = 'failed') AS failed_count,
       count(*) FILTER (job_status = 'running') AS running_count,
       try_cast(sum(item_count) AS BIGINT) AS item_total,
       avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM job_runs JOIN {{stream_job_outcomes}} USING (job_id)
GROUP BY ALL
