-- Exactly DD/MM/YYYY and a real day.
CASE WHEN regexp_full_match($arg, '\d{2}/\d{2}/\d{4}') AND $arg NOT LIKE '%0000'
     THEN try_strptime($arg, '%d/%m/%Y')::DATE END
