-- The lowest score of each velocity risk category.
SELECT *
FROM (VALUES (50, 'High Risk - Block'), (30, 'Medium Risk - Review'), (15, 'Low Risk - Monitor'),
             (0, 'Normal')) AS categories (risk_score, risk_category)
