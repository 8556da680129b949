-- Each applicant's transactions from 90 days before the application, in all and up to that day.
WITH sent AS (
    SELECT user_id, transaction_date::DATE AS sent_on
    FROM wallet_transactions JOIN wallets ON wallet_id = sender_wallet_id
)
SELECT loan_id, user_id, application_date,
       count(*) FILTER (application_date - sent_on <= 90) AS transaction_count_last_90_days,
       count(*) FILTER (application_date - sent_on BETWEEN 1 AND 90)
           AS transactions_before_application
FROM loan_applications LEFT JOIN sent USING (user_id)
GROUP BY ALL
