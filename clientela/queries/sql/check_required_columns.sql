SELECT path, '' AS column_name, fault
FROM checked_sheets WHERE kind = 'contacts' AND fault = 'no_rows'
UNION ALL
SELECT path, expected, fault
FROM checked_sheets JOIN header_mismatches USING (path, kind) WHERE fault = 'missing_columns'
