WITH observations AS (
    SELECT ab_variant, user_id, avg(duration_sec) AS x
    FROM (SELECT DISTINCT * FROM web_events)
    WHERE user_id IS NOT NULL AND ab_variant IS NOT NULL AND duration_sec IS NOT NULL
    GROUP BY ALL
), variants AS (
    SELECT ab_variant, count(*) AS n, avg(x) AS m, var_samp(x) AS v FROM observations GROUP BY ALL
)
SELECT t.ab_variant, t.n AS user_count, t.m AS mean_duration, t.v AS var_duration,
       t.m / nullif(c.m, 0) - 1 AS lift,
       (t.m - c.m) / nullif(sqrt(t.v / t.n + c.v / c.n), 0) AS welch_t
FROM variants t LEFT JOIN variants c ON c.ab_variant = 'control' AND t.ab_variant <> 'control'
