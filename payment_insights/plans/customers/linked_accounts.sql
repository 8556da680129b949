-- The users who share an email or a phone number, directly or through others.
WITH RECURSIVE contacts AS (
    SELECT user_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email,
           nullif(regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^00', ''), '')
               AS phone
    FROM users
), links AS MATERIALIZED (
    SELECT one.user_id, other.user_id AS other_id
    FROM contacts AS one
    JOIN contacts AS other ON one.email = other.email OR one.phone = other.phone
    WHERE one.user_id <> other.user_id
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.user_id, links.other_id
    FROM reached JOIN links ON links.user_id = reached.other_id
), members AS (
    SELECT user_id, min(other_id) AS group_id FROM reached GROUP BY user_id
), borrowing AS (
    SELECT group_id, count(*) FILTER (loan_status = 'Disbursed') AS open_loans,
           count(*) FILTER (loan_status = 'Defaulted') AS defaulted_loans
    FROM members LEFT JOIN loan_applications USING (user_id)
    GROUP BY group_id
)
SELECT user_id, kyc_status, group_id, count(*) OVER (PARTITION BY group_id) AS accounts,
       count(*) FILTER (kyc_status = 'Rejected') OVER (PARTITION BY group_id) AS rejected_accounts,
       open_loans, defaulted_loans
FROM members JOIN users USING (user_id) JOIN borrowing USING (group_id)
