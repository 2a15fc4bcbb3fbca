-- Latest value of three summary tags per account and currency, read as numbers.
WITH last AS (
  SELECT account, currency, tag,
    CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
      THEN CAST(trim(value) AS DOUBLE) END AS v
  FROM account_values WHERE tag IN ('TotalCashValue', 'BuyingPower', 'AvailableFunds')
  QUALIFY row_number() OVER (PARTITION BY account, currency, tag ORDER BY ts DESC, seq DESC) = 1
)
SELECT account, currency,
  max(v) FILTER (WHERE tag = 'TotalCashValue') AS total_cash_value,
  max(v) FILTER (WHERE tag = 'BuyingPower') AS buying_power,
  max(v) FILTER (WHERE tag = 'AvailableFunds') AS available_funds
FROM last GROUP BY account, currency
