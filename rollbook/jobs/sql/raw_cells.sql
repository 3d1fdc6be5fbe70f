{{cells(accounts)}}
UNION ALL {{cells(learners)}}
UNION ALL {{cells(enrollments)}}
UNION ALL {{cells(opportunities)}}
UNION ALL {{cells(cohorts)}}
UNION ALL {{cells(campaigns)}}
