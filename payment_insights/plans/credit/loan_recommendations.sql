-- The lowest score of each recommendation.
SELECT *
FROM (VALUES (60, 'High Risk - Reject'), (40, 'Medium Risk - Manual Review'),
             (20, 'Low Risk - Approve with Conditions'), (0, 'Low Risk - Auto Approve'))
     AS recommendations (default_risk_score, recommendation)
