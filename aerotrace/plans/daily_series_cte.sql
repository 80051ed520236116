-- Fragment: the airport-day series, the calendar spine, the airport x spine
-- grid, trailing 7-day means and network totals.
@current_flights@,
ends AS (
    SELECT origin AS airport, fl_date, 1 AS dep, 0 AS arr FROM flights
    UNION ALL
    SELECT dest, fl_date, 0, 1 FROM flights
),
series AS (
    SELECT airport, fl_date, CAST(count(*) AS BIGINT) AS movements
    FROM ends GROUP BY airport, fl_date
    HAVING sum(dep) >= 1 AND sum(arr) >= 1
),
bounds AS (
    SELECT min(fl_date) AS first_date, max(fl_date) AS last_date FROM flights
),
spine AS (
    SELECT CAST(g.d AS DATE) AS fl_date,
           CAST(date_diff('day', b.first_date, CAST(g.d AS DATE)) AS INTEGER) AS t,
           CAST(date_diff('day', b.first_date, b.last_date) + 1 AS INTEGER) AS n_days
    FROM bounds b, generate_series(CAST(b.first_date AS TIMESTAMP), CAST(b.last_date AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
grid AS (
    SELECT a.airport, s.fl_date, s.t, s.n_days, v.movements AS value
    FROM (SELECT DISTINCT airport FROM series) a
    CROSS JOIN spine s
    LEFT JOIN series v ON v.airport = a.airport AND v.fl_date = s.fl_date
),
rolling AS (
    SELECT * FROM (
        SELECT airport, fl_date, t,
            CASE WHEN count(value) OVER w = 7 THEN sum(value) OVER w / 7.0 ELSE 0.0 END AS rolling_mean
        FROM grid
        WINDOW w AS (PARTITION BY airport ORDER BY t ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    ) WHERE t >= 6
),
totals AS (
    SELECT s.fl_date, s.t, s.n_days, CAST(coalesce(sum(v.movements), 0) AS BIGINT) AS movements
    FROM spine s LEFT JOIN series v ON v.fl_date = s.fl_date
    GROUP BY s.fl_date, s.t, s.n_days
),
rolling_totals AS (
    SELECT fl_date, sum(rolling_mean) AS rolling_total FROM rolling GROUP BY fl_date
)
