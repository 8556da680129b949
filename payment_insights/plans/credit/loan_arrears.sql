-- Each funded loan's standing on the reporting date.
-- uses: loan_standings
SELECT * EXCLUDE (day) FROM loan_standings WHERE day = DATE '2024-06-30'
