-- Bars of the last 90 days before 2026-12-31 (91 dates).
SELECT symbol, date, open, high, low, close, volume FROM raw_prices
WHERE date >= DATE '2026-12-31' - 90
