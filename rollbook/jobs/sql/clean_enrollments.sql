SELECT * FROM {{cleaned_enrollments_of(enrollments)}}
