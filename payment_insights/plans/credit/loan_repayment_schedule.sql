-- The instalments of each disbursed loan.
-- uses: funded_instalments
SELECT funded_instalments.*
FROM funded_instalments JOIN loan_applications USING (loan_id)
WHERE loan_status = 'Disbursed'
