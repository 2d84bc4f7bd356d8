-- Days between trading date and UTC load date, per symbol.
SELECT symbol,
  count(*) FILTER (WHERE ingested_at IS NOT NULL) AS stamped_rows,
  max(CAST(ingested_at AS DATE) - date) AS max_lag_days,
  avg(CAST(ingested_at AS DATE) - date) AS mean_lag_days,
  count(*) FILTER (WHERE ingested_at IS NULL) AS unstamped_rows
FROM raw_prices
GROUP BY symbol
HAVING count(*) FILTER (WHERE ingested_at IS NOT NULL) > 0
