-- uses: scored
WITH positions AS (
    SELECT *, CASE WHEN proba >= 0.5 THEN 1 WHEN allow_short THEN -1 ELSE 0 END AS held
    FROM (SELECT *, unnest([false, true]) AS allow_short FROM scored)
), returns AS (
    SELECT *, held * next_return AS gross, 0.0005::DOUBLE * abs(held - lag(held, 1, 0) OVER (
        PARTITION BY series_id, candidate, allow_short ORDER BY trade_date)) AS cost, gross - cost AS net
    FROM positions
), equities AS (
    SELECT *, product(1 + net) OVER (PARTITION BY series_id, candidate, allow_short ORDER BY trade_date) AS equity
    FROM returns
)
SELECT *, equity / greatest(1, max(equity) OVER (
    PARTITION BY series_id, candidate, allow_short ORDER BY trade_date)) - 1 AS drawdown
FROM equities
