-- Every submitted job with 'ok' or the reason why its parameters are rejected.
WITH requests AS (
    SELECT *, {{json_members: document}} AS params
    FROM (SELECT *, {{json_object: params_json}} AS document FROM job_runs)),
typed AS (
    SELECT *, {{json_integer: params['max_weeks']}} AS max_weeks,
           {{json_integer: params['num_players']}} AS num_players,
           {{json_integer: params['start_year']}} AS start_year, {{json_integer: params['end_year']}} AS end_year
    FROM requests)
SELECT job_id, job_type,
       CASE WHEN job_type NOT IN ('rankings', 'tournaments', 'players') THEN 'unknown_type'
            WHEN document IS NULL THEN 'bad_json'
            WHEN job_type = 'rankings' THEN
                CASE WHEN coalesce(params['ranking_type']::VARCHAR, '') NOT IN ('"singles"', '"doubles"')
                    THEN 'bad_ranking_type'
                     WHEN coalesce(params['max_weeks']::VARCHAR, 'null') = 'null' OR max_weeks BETWEEN 1 AND 500
                         THEN 'ok'
                     ELSE 'bad_limit' END
            WHEN job_type = 'players' THEN if(num_players BETWEEN 1 AND 500, 'ok', 'bad_limit')
            WHEN (start_year BETWEEN 1990 AND 2030 AND end_year BETWEEN 1990 AND 2030) IS NOT TRUE THEN 'bad_year'
            WHEN regexp_full_match(params['types']::VARCHAR, '\[("(gs|atp|ch|fu)",?)+\]') IS NOT TRUE THEN 'bad_types'
            WHEN start_year > end_year THEN 'year_order'
            ELSE 'ok' END AS verdict
FROM typed
