-- uses: key_profile
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT table_name AS model, key_column AS column_name, unnest(['unique', 'not_null']) AS test,
             unnest([repeated_keys, null_keys]) AS failures
      FROM key_profile)
