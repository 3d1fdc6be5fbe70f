SELECT reporting_starts,
       CASE WHEN regexp_full_match(reporting_starts, ' *\d\d?/\d\d?/\d{4} *')
             AND reporting_starts NOT LIKE '%0000%'
            THEN try_strptime(trim(reporting_starts), '%d/%m/%Y')::DATE END AS parsed_date,
       parsed_date IS NULL AS would_fail,
       count(*) AS row_count
FROM campaigns
WHERE reporting_starts IS NOT NULL
GROUP BY reporting_starts
