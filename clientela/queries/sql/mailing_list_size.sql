SELECT count(*) AS list_rows FROM mailing_lists WHERE year_filter = 'all'
