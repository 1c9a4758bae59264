SELECT customer_code, email, revenue::DOUBLE AS revenue FROM mailing_lists WHERE year_filter = 'all'
