-- An ISO date with optional time and offset, as a UTC timestamp.
CASE WHEN $arg NOT LIKE '0000%' AND regexp_full_match(
        $arg, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
     THEN try_cast(regexp_replace($arg, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
        CASE WHEN regexp_matches($arg, '[+-]\d\d:\d\d$')
             THEN try_cast($arg[-6] || '1' AS INT)
                  * (try_cast($arg[-5:-4] AS INT) * 60 + try_cast($arg[-2:] AS INT))
             ELSE 0 END) END
