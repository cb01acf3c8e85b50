-- published_outputs: reference statement over the tables as views, default parameters.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY stage, year, variable) AS attempts,
           max(CASE WHEN status = 'committed' THEN write_id END) OVER (PARTITION BY stage, year, variable) AS latest_id
    FROM output_log
),
published AS (
    SELECT stage, year, variable, write_id, units, n_rows, method, written_at, attempts
    FROM latest WHERE status = 'committed' AND write_id = latest_id
)
SELECT * FROM published
