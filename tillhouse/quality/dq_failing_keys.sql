-- uses: published_keys
SELECT model, if(key_value IS NULL, 'not_null', 'unique') AS test, key_value, row_count
FROM published_keys
WHERE key_value IS NULL OR row_count > 1
