-- The payments that cross a border.
-- uses: classify_cross_border
SELECT * FROM classify_cross_border WHERE sender_country <> receiver_country
