WITH
-- include: marts/applications_by_month
SELECT * EXCLUDE (avg_processing_seconds, avg_payment_ratio, most_popular_product) FROM applications_by_month
