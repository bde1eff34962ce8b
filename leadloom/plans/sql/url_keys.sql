-- uses: url_segments, decoded_texts
SELECT url, segment, decoded AS profile_key
FROM url_segments JOIN decoded_texts ON raw = segment
