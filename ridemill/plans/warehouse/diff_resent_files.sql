WITH versions AS (
    SELECT source_file, delivered_at,
        struct_pack(*COLUMNS(* EXCLUDE (source_file, delivered_at))) AS record, count(*) AS copies
    FROM delivered_records
    WHERE service = 'yellow'
    GROUP BY ALL
),
deliveries AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS previous
    FROM (SELECT DISTINCT source_file, delivered_at FROM yellow_resent)
),
earlier AS (
    SELECT d.source_file, d.delivered_at, record, copies AS before
    FROM deliveries AS d
    JOIN versions AS v
        ON v.source_file = d.source_file AND v.delivered_at IS NOT DISTINCT FROM previous
),
compared AS (
    SELECT source_file, delivered_at, coalesce(before, 0) AS b, coalesce(copies, 0) AS a
    FROM (SELECT * FROM versions WHERE delivered_at IS NOT NULL)
    FULL JOIN earlier USING (source_file, delivered_at, record)
)
SELECT source_file, delivered_at, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after,
    sum(least(a, b))::BIGINT AS unchanged,
    sum(greatest(b - a, 0))::BIGINT AS removed,
    sum(greatest(a - b, 0))::BIGINT AS added
FROM compared
GROUP BY ALL
