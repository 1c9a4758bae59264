SELECT position, email FROM mailing_lists WHERE year_filter = 'all'
