-- The moves of open loans from one month end to the next.
-- uses: loan_standings
SELECT later.day AS month_end, earlier.state AS from_state, later.state AS to_state,
       count(*) AS loans, sum(earlier.outstanding) AS opening_outstanding,
       loans / sum(loans) OVER same_start AS roll_rate,
       opening_outstanding / sum(opening_outstanding) OVER same_start AS balance_roll_rate
FROM loan_standings AS earlier
JOIN loan_standings AS later
  ON later.loan_id = earlier.loan_id AND later.day = last_day(earlier.day + 1)
WHERE earlier.state NOT IN ('defaulted', 'repaid')
GROUP BY later.day, earlier.state, later.state
WINDOW same_start AS (PARTITION BY later.day, earlier.state)
