-- The UTC date of epoch milliseconds cut toward zero to seconds, in the years 1 to 9999.
CASE WHEN regexp_full_match($arg, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND trunc(try_cast($arg AS DOUBLE) / 1000) BETWEEN -62135596800 AND 253402300799
     THEN DATE '1970-01-01' + try_cast(floor(trunc(try_cast($arg AS DOUBLE) / 1000) / 86400) AS INT)
     END
