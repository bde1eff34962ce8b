-- uses: decoded_texts
SELECT leads.*, decoded AS profile_key
FROM leads LEFT JOIN decoded_texts ON raw = slug
