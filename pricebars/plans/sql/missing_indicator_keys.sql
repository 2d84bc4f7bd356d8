-- Bar keys without indicators and indicator keys without bars.
SELECT symbol, date, 'no_indicator' AS side FROM (
  SELECT DISTINCT symbol, date FROM raw_prices EXCEPT SELECT DISTINCT symbol, date FROM technical_indicators)
UNION ALL
SELECT symbol, date, 'no_bar' AS side FROM (
  SELECT DISTINCT symbol, date FROM technical_indicators EXCEPT SELECT DISTINCT symbol, date FROM raw_prices)
