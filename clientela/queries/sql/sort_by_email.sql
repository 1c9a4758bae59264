SELECT position, email, customer_code FROM mailing_lists WHERE year_filter = '2026'
