-- How often each value of `watched` occurs in the last 60 days, in up to 756 before them, and in all before them.
SELECT series_id, feature, value, count(*) FILTER (age <= 60) AS now,
       count(*) FILTER (age BETWEEN 61 AND 816) AS lately, count(*) FILTER (age > 60) AS ever
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, feature ORDER BY trade_date DESC) AS age FROM watched
    QUALIFY count(*) OVER (PARTITION BY series_id, feature) >= 180
)
GROUP BY ALL
