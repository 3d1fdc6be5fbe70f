-- Upper case for the first character of each run of letters and digits, lower case for the rest.
CASE WHEN $arg = '' THEN '' ELSE array_to_string(
    [upper(run[1]) || lower(run[2:])
     FOR run IN regexp_extract_all($arg, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')], '') END
