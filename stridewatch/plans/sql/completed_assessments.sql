SELECT customer, assessment_no, started_at, finished_at FROM assessments
