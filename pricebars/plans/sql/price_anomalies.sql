-- Non-positive close, high below low, or close above 1.5 times the high.
SELECT symbol, 'price_anomaly' AS check_name, 'critical' AS severity, date AS affected_date,
  'close=' || rtrim(rtrim(CAST(CAST(CAST(close AS VARCHAR) AS DECIMAL(38,6)) AS VARCHAR), '0'), '.')
    || ', high=' || rtrim(rtrim(CAST(CAST(CAST(high AS VARCHAR) AS DECIMAL(38,6)) AS VARCHAR), '0'), '.')
    || ', low=' || rtrim(rtrim(CAST(CAST(CAST(low AS VARCHAR) AS DECIMAL(38,6)) AS VARCHAR), '0'), '.') AS detail
FROM raw_prices
WHERE close <= 0 OR high < low OR close > high * 1.5
