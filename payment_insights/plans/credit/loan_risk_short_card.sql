-- Decisions by the coarser scorecard.
-- uses: loan_facts
SELECT loan_id, username, loan_amount, credit_score,
       if(credit_score < 600, 30, 0) + if(100 * due > 40 * earned, 20, 0)
           + if(employment_status = 'Unemployed', 20, 0)
           + if(transaction_count_last_90_days < 5, 10, 0) AS default_risk_score,
       if(default_risk_score >= 60, 'High Risk - Reject',
          if(default_risk_score >= 40, 'Medium Risk - Manual Review', 'Low Risk - Approve'))
           AS recommendation
FROM loan_facts
