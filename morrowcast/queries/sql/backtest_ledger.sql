-- uses: ledger
SELECT series_id, candidate, trade_date, held, gross, cost, net, equity, drawdown FROM ledger WHERE NOT allow_short
