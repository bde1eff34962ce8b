-- uses: parsed_records
SELECT * FROM parsed_records WHERE profile_key IS NOT NULL
