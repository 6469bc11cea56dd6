SELECT series_id, trade_date, name[7:] AS candidate,
       list_position(['logistic', 'svm', 'forest', 'network', 'boosted',
                      'majority', 'persistence', 'stratified', 'buy_and_hold'], candidate) AS candidate_no,
       if(candidate_no <= 5, 'model', 'baseline') AS kind, window_no, label, next_return, proba
FROM (SELECT DISTINCT * FROM forecasts) UNPIVOT (proba FOR name IN (COLUMNS('^proba_')))
WHERE NOT isnan(proba)
