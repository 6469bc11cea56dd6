-- uses: ledger
SELECT series_id, candidate, allow_short, product(1 + net) - 1 AS total_return,
       if(total_return <= -1, -1, pow(1 + total_return, 252 / count(*)) - 1) AS cagr,
       stddev_samp(net) * sqrt(252) AS volatility,
       if(stddev_samp(net) < 1e-12, 0, avg(net) / stddev_samp(net) * sqrt(252)) AS sharpe,
       min(drawdown) AS max_drawdown, avg(abs(held)) AS exposure, avg((gross > 0)::INT) FILTER (held != 0) AS hit_ratio,
       count(*) FILTER (cost > 0) AS n_trades, sum(cost) AS costs
FROM ledger GROUP BY series_id, candidate, allow_short
