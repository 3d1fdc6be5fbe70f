SELECT (row_number() OVER (
           ORDER BY size DESC NULLS FIRST, cohort_code NULLS LAST, start_date NULLS LAST,
                    end_date NULLS LAST, cohort_id NULLS LAST))::INT AS place, *
FROM cohorts
QUALIFY place <= 10
